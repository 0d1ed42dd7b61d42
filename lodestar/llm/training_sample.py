"""Bounded samples of labelled texts, brought to Spark's driver as hashed features."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.text_hashing import text_blocks

# Hashes a block of texts: (bytes, text offsets) -> (feature bucket of each n-gram, text offsets into them).
Hasher = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def bounded_sample(rows: DataFrame, size: int, keys: list[str] | None = None) -> DataFrame:
    """About ``size`` of the rows (all, if there are fewer), the same ones in every run.

    A row is chosen by a hash of ``keys`` (all columns, if not given), so neither order
    nor partitioning matters.
    """
    share = size / max(rows.count(), 1)
    if share >= 1:
        return rows
    return rows.where(F.pmod(F.xxhash64(*(keys or rows.columns), F.lit(17)), F.lit(1 << 30)) < int(share * (1 << 30)))


def labelled_sample(labels: DataFrame, docs: DataFrame, size: int, label: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``label`` and ``text`` of about ``size`` labelled documents.

    Only the bounded sample of labels is sent to all tasks; the texts stay where they
    are read. A document with several labels counts with the highest.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    chosen = bounded_sample(known.groupBy(key).agg(F.max(label).alias("label")), size)
    return docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("text")).join(F.broadcast(chosen), key).select("label", "text")


def collect_features(sample: DataFrame, hasher: Hasher) -> tuple[list[np.ndarray], np.ndarray]:
    """The hashed features of each sampled text and its label; ``sample`` has ``label`` and ``text``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                buckets, ends = hasher(data, offsets)
                packed = [buckets[a:b].astype(np.int32).tobytes() for a, b in zip(ends[:-1], ends[1:])]
                labels = batch.column("label").slice(first, len(packed))
                yield pa.RecordBatch.from_arrays([labels, pa.array(packed, pa.binary())], ["label", "buckets"])

    kind = sample.schema["label"].dataType.simpleString()
    rows = sample.mapInArrow(hashed, f"label {kind}, buckets binary").toPandas()
    # Tasks finish in any order; training needs the same order every time.
    rows = rows.sort_values(["label", "buckets"], ignore_index=True)
    return [np.frombuffer(b, np.int32) for b in rows["buckets"]], rows["label"].to_numpy()


def row_sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (its rows, if it has two dimensions) between successive ends."""
    sums = np.zeros((len(values) + 1, *values.shape[1:]), np.float64)
    np.cumsum(values, axis=0, out=sums[1:])
    return sums[ends[1:]] - sums[ends[:-1]]
