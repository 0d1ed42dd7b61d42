"""Classifiers by held-out accuracy, tokens by exact round trips, personal data and codes by brute force."""

import random
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from lodestar.llm import hamming_search, language_id, packing, pii, quality, subwords, toxicity


def test_language_of_unseen_texts(spark, odd_docs):
    # Two made-up languages with their own syllables.
    random_, syllables = random.Random(2), {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "erd", "ost"]}
    rows = [
        (i, " ".join("".join(random_.choices(syllables[lang], k=3)) for _ in range(30)), lang)
        for i, lang in enumerate(["aa", "bb"] * 150)
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.fit_language_model(docs.where("doc_id < 200"))
    found = language_id.identify_language(docs.where("doc_id >= 200"), model)
    assert found.where("lang_pred = lang AND lang_accepted").count() == 100
    odd = language_id.identify_language(odd_docs, model)
    assert odd.count() == odd_docs.count()
    blank = odd.where("text IS NULL OR trim(text) = ''").select("lang_pred", "lang_score", "lang_accepted").distinct().collect()
    assert ("und", 0.0, False) in [tuple(r) for r in blank]
    assert language_id.fit_language_model(docs.limit(0)).languages == ["und"]


def test_unknown_languages_are_rejected(spark):
    # Three made-up languages that share some syllables; each is left out of training in turn.
    random_ = random.Random(4)
    syllables = {"aa": ["ka", "lo", "mi", "tu", "en"], "bb": ["sch", "ung", "erd", "ost", "en"], "cc": ["ión", "pla", "qui", "dad", "mi"]}

    def text(*langs):
        return " ".join("".join(random_.choices(syllables[random_.choice(langs)], k=3)) for _ in range(60))

    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 150)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    for unknown in syllables:
        model = language_id.fit_language_model(docs.where(F.col("lang") != unknown).where("doc_id < 300"))
        mixed = spark.createDataFrame([(i, text(*syllables.keys() - {unknown}), "mixed") for i in range(50)], docs.schema)
        found = language_id.identify_language(docs.where("doc_id >= 300").union(mixed), model)
        accepted = {r.lang: r.share for r in found.groupBy("lang").agg(F.avg(F.col("lang_accepted").cast("int")).alias("share")).collect()}
        assert accepted.pop(unknown) <= 0.05
        assert min(accepted.values()) >= 0.98


def labelled_texts(spark, words, bad_word: str):
    random_, rows = random.Random(3), []
    for i in range(400):
        text = words(40, i)
        if i % 2:
            for _ in range(random_.choice([1, 8])):
                text.insert(random_.randrange(len(text)), bad_word)
        rows.append((i, " ".join(text), i % 2))
    return spark.createDataFrame(rows, "doc_id bigint, text string, flag int")


def test_quality_of_unseen_texts(spark, words, odd_docs):
    docs = labelled_texts(spark, words, "%%%")
    labels = docs.select("doc_id", (1 - F.col("flag")).alias("quality"))
    model = quality.fit_quality_model(docs, labels.where("doc_id < 300"))
    scored = docs.where("doc_id >= 300").select("flag", quality.quality_score(docs, model).alias("score"))
    assert scored.where("(score >= 0.5) = (flag = 0)").count() >= 95
    scores = [r.score for r in odd_docs.select(quality.quality_score(odd_docs, model).alias("score")).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)


def test_severity_follows_the_share_of_abuse(spark, words, odd_docs):
    docs = labelled_texts(spark, words, "abuse")
    model = toxicity.fit_severity_model(docs, docs.select("doc_id", "flag").where("doc_id < 300"), "flag", binary=True)
    assert (np.diff(model.thresholds) > 0).all() and len(model.thresholds) == 2
    scored = docs.where("doc_id >= 300").select("flag", F.size(F.split("text", "abuse")).alias("n"), toxicity.severity(docs, model).alias("s"))
    rows = scored.select("flag", "n", "s.*").collect()
    assert np.mean([(r.grade > 0) == bool(r.flag) for r in rows]) >= 0.95
    mild, severe = ([r.expected for r in rows if r.n == n] for n in (2, 9))
    assert np.mean(mild) < np.mean(severe)
    assert odd_docs.select(toxicity.severity(odd_docs, model)).count() == odd_docs.count()


def test_packing_keeps_every_token_once(spark, odd_docs, tokenizer_dir, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "RANGE_TOKENS", 40_000)
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(path)
    # Made-up texts: an end mark inside a text, and more white space in a row than a split by backtracking can hold.
    more = spark.createDataFrame([("One.<|endoftext|> Two.",), ("a" + " " * 1_000_100 + "b",)], "text string")
    docs = odd_docs.unionByName(more, allowMissingColumns=True).withColumn("doc_id", F.monotonically_increasing_id())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, path, length=256).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.tokens, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for r in docs.select("doc_id", "text").collect():
        whole = [token for _, part in sorted(pieces[r.doc_id]) for token in part]
        assert whole == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
    for parts in sequences.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 256
    assert packing.pack(docs.limit(0), path).count() == 0


def test_hilbert_curve_visits_neighbours():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = packing.hilbert_key(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_subwords_equal_the_library_and_decode(spark, odd_docs, tokenizer_dir):
    import sentencepiece

    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    library, vocabulary = sentencepiece.SentencePieceProcessor(model_file=path), subwords.read_vocabulary(path)
    texts = ["Hello  world", " a\nb\r\n", "中文 x", "\x01\x02 y", "if (a == b) {\n    return;\n}", "  end  ", "a" * 2000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for r in subwords.decode(subwords.encode(docs, vocabulary), vocabulary).collect():
        assert r.ids == library.encode(texts[r.doc_id]) and r.text == texts[r.doc_id]
    small = odd_docs.where("length(text) < 1000 OR text IS NULL")
    found = sorted(map(tuple, (r.ids for r in subwords.encode(small, vocabulary).collect())))
    assert found == sorted(tuple(library.encode(r.text or "")) for r in small.select("text").collect())


def test_subwords_are_encoded_without_a_shuffle(spark, odd_docs, tokenizer_dir, capsys):
    import sentencepiece

    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    encoded = subwords.encode(odd_docs, subwords.read_vocabulary(path))
    encoded.explain()
    assert "Exchange" not in capsys.readouterr().out
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    # Very long texts and words are among them.
    expected = [(r.doc_id, library.encode(r.text or "")) for r in odd_docs.collect()]
    assert [(r.doc_id, r.ids) for r in encoded.collect()] == expected


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(x) <= 255 for x in v.split("."))),
        ("card", r"[0-9]([ -]?[0-9])+", lambda v, d: 16 <= len(d) <= 19 and luhn(d)),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v, d: 8 <= len(d) <= 15),
    ]
    return [
        (kind, m.start(), m.end())
        for kind, pattern, valid in rules
        for m in re.finditer(pattern, text)
        if valid(m[0], re.sub("[^0-9]", "", m[0]))
    ]


def test_personal_data_matches_plain_rules(spark, odd_docs):
    # Made-up fragments that join to valid and broken addresses and numbers.
    parts = ["a", "b@c.d", "@", ".", "-", "_", "+", "1", "23", "4111 1111 1111 1111", "1.2.3.4", "+49 170 1234567", " ", "\U0001f600", "("]
    random_ = random.Random(1)
    texts = ["".join(random_.choices(parts, k=random_.randint(0, 14))) for _ in range(3000)]
    texts += ["1" * 50_000, "a" * 50_000, "1." * 20_000, "+1(" * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for r in pii.find_personal_data(docs).collect():
        assert [(s.kind, s.start, s.end) for s in r.pii if s.kind != "iban"] == plain_spans(texts[r.doc_id])
    assert pii.mask_personal_data(odd_docs).count() == odd_docs.count()


def test_masking_and_context(spark):
    # A made-up phone number and the well-known sample account number.
    docs = spark.createDataFrame([("Call +49 170 1234567, IBAN GB82 WEST 1234 5698 7654 32.",), ("IBAN GB83 WEST 1234 5698 7654 32",)], "text string")
    assert [r.text for r in pii.mask_personal_data(docs).collect()] == ["Call [phone], IBAN [iban].", "IBAN GB83 WEST 1234 5698 7654 32"]
    scores = {s.kind: s.score for r in pii.find_personal_data(docs).collect() for s in r.pii}
    assert scores["phone"] > pii.PHONE.base_score


def test_account_numbers_end_at_their_length(spark):
    # The well-known sample account numbers, in made-up sentences.
    german, british = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    texts = {
        "IBAN DE89370400440532013000 Bitte bald": "IBAN [iban] Bitte bald",
        f"IBAN {british} Please pay": "IBAN [iban] Please pay",
        f"IBAN {german} BIC COBADEFFXXX": "IBAN [iban] BIC COBADEFFXXX",
        f"{german} 2024 A": "[iban] 2024 A",
        f"\U0001f600 {german} {british} X": "\U0001f600 [iban] [iban] X",
        # "NO12 345 DE89 3704" has the length of a Norwegian number.
        f"NO12 345 {german}": "NO12 345 [iban]",
        f"{german}1": f"{german}1",
    }
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    assert {r.text for r in pii.mask_personal_data(docs).collect()} == set(texts.values())
    for r in pii.find_personal_data(docs).collect():
        assert all(r.text[s.start : s.end] == s.value for s in r.pii)


def test_nearest_codes_match_brute_force(spark):
    random_ = np.random.default_rng(4)
    codes = random_.integers(-(2**63), 2**63, 600)
    codes[:150] = codes[0]  # a quarter of the rows share one code
    codes[150:250] = codes[150] ^ (1 << random_.integers(0, 62, 100))
    rows = [(i, int(c)) for i, c in enumerate(codes)] + [(None, 5), (9999, None)]
    table = spark.createDataFrame(rows, "id bigint, code bigint")
    found = defaultdict(list)
    for r in hamming_search.nearest_codes(table, table.where("id % 20 = 0"), k=7).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.distance, r.neighbour_id))
    for query in range(0, 600, 20):
        apart = np.bitwise_count((codes ^ codes[query]).view(np.uint64)).tolist()
        assert found[query] == sorted((d, i) for i, d in enumerate(apart) if i != query)[:7]
    assert hamming_search.nearest_codes(table.limit(0), table.limit(0)).count() == 0


def test_texts_with_very_many_matches(spark):
    """Made-up texts: a long table of numbers, and a list of addresses, some of which overlap other data."""
    numbers = " ".join(str(i % 90 + 10) for i in range(50_000))
    addresses = [f"é user{i}@mail.example" + f" +49 30 {1_000_000 + i}@x.example" * (i % 50 == 0) for i in range(3_000)]
    docs = spark.createDataFrame([(1, numbers), (2, "\U0001f600".join(addresses))], "doc_id int, text string")
    found = {r.doc_id: r for r in pii.find_personal_data(docs).collect()}
    assert not found[1].pii
    emails = [(s.start, s.end) for s in found[2].pii if s.kind == "email"]
    assert emails == [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", found[2].text)]
    masked, at, text = "", 0, found[2].text
    spans = sorted((s.start, s.end, s.kind) for s in found[2].pii)
    while spans:
        start, end, kind = spans.pop(0)
        while spans and spans[0][0] < end:
            end = max(end, spans.pop(0)[1])
        masked, at = masked + text[at:start] + f"[{kind}]", end
    hidden = {r.doc_id: r.text for r in pii.mask_personal_data(docs).collect()}
    assert hidden == {1: numbers, 2: masked + text[at:]}
