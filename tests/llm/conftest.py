"""Small made-up texts shared by the tests of the text operators."""

import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.fail("set TOKENIZER_DIR to the folder of tokenizer files")
    return folder


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and very long texts, repeated rows and ids, and columns with clashing names."""
    long = " ".join(f"word{i % 977}" for i in range(60_000))
    rows = [
        (1, "A plain text about nothing in particular, written for the test.", "en"),
        (1, "A plain text about nothing in particular, written for the test.", "en"),
        (2, "", "en"),
        (3, None, None),
        (None, "A text without an id.", "en"),
        (None, None, None),
        (4, long, "en"),
        (5, "x" * 50_000, None),
        (6, " \t\n ", "de"),
        (6, "Another text under the same id as white space.", "en"),
        (7, "12345 !!! é\U0001f600", None),
    ]
    names = ["id", "key", "set", "word", "keep_id", "kept", "pii", "rank", "start", "tokens", "lang_pred", "site", "place", "label"]
    columns = "doc_id bigint, text string, lang string, " + ", ".join(f"`{n}` string" for n in names)
    return spark.createDataFrame([(*row, *["extra"] * len(names)) for row in rows], columns)


@pytest.fixture(scope="session")
def words():
    """A function that makes a text of so many made-up words from a seed."""

    def make(count: int, seed: int) -> list[str]:
        random_ = random.Random(seed)
        return ["".join(random_.choices("abcdefghij", k=5)) for _ in range(count)]

    return make
