r"""Find texts that are equal up to white space, with an extendible-hash index on shared files.

Two texts are equal if they are identical after each run of white space
(``[\x20\x09-\x0D]+``) is replaced by one space; a null text counts as empty. Of equal
texts, the row with the smallest id stays (a null id counts as larger than any other).

The index is a table of Parquet files under the session's shared folder with one entry
per different text. A text's key is a 64-bit hash, and the leading bits of the key name
its bucket. The directory starts with one bucket and doubles: a bucket with more keys
than its capacity is split by one more bit, until all fit or the directory has its full
size. Each bucket has one owner task, so owners process ranges of keys. Texts that
share a key are told apart by comparing their bytes, and chained in the bucket.

Copies are merged before they are sent to their owner, so a text that makes up a third of
all rows costs its owner one row per task that read it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.workspace import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"

# The directory has 2^16 slots at most, whatever the data; owners of fuller buckets chain more.
DIRECTORY_BITS = 16


def normalized(text: Column) -> Column:
    """The text by which copies are told: runs of white space become one space, null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def _slot(key: Column) -> Column:
    """The leading bits of a key that name its slot in the directory."""
    return F.shiftrightunsigned(key, 64 - DIRECTORY_BITS).cast("int")


def build_directory(keys: DataFrame, capacity: int) -> DataFrame:
    """Map each slot in use to its bucket: the shortest prefix of bits with at most ``capacity`` keys.

    ``keys`` has the column ``key``, without repeats. Doubling the directory bit by bit
    comes down to counting the keys under every prefix of every slot.
    """
    slots = keys.groupBy(_slot(F.col("key")).alias("slot")).agg(F.count("*").alias("keys"))
    prefixes = slots.select(
        "slot", "keys", F.explode(F.sequence(F.lit(0), F.lit(DIRECTORY_BITS))).alias("depth")
    ).withColumn("prefix", F.expr(f"shiftright(slot, {DIRECTORY_BITS} - depth)"))
    fitting = (
        prefixes.groupBy("depth", "prefix")
        .agg(F.sum("keys").alias("keys"), F.collect_list("slot").alias("slots"))
        .where((F.col("keys") <= capacity) | (F.col("depth") == DIRECTORY_BITS))
    )
    return (
        fitting.select(F.explode("slots").alias("slot"), "depth", "prefix")
        .groupBy("slot")
        .agg(F.min(F.struct("depth", "prefix")).alias("bucket"))
        .select("slot", F.col("bucket.depth").alias("depth"), F.col("bucket.prefix").alias("prefix"))
    )


def build_index(docs: DataFrame, text: str = "text", key: str = "doc_id", capacity: int = 10_000) -> DataFrame:
    """One entry per different text: bucket (depth, prefix), key, place in the key's chain,
    digest (SHA-256 of the normalised text), ``keep_id`` and ``group_size``.

    The entries lie in shared Parquet files, those of a bucket together and in key order.
    """
    texts = docs.select(F.col(key).alias("id"), normalized(F.col(text)).alias("text"))
    # Grouping by the text itself compares bytes; the hash only decides where they meet.
    entries = materialize(
        texts.groupBy(F.xxhash64("text").alias("key"), "text")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("key", F.sha2("text", 256).alias("digest"), "keep_id", "group_size"),
        "text-entries",
    )
    directory = build_directory(entries.select("key").distinct(), capacity)
    chained = entries.groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("digest", "keep_id", "group_size"))).alias("chain")
    )
    owned = (
        chained.join(F.broadcast(directory), _slot(F.col("key")) == F.col("slot"))
        .repartition("depth", "prefix")
        .sortWithinPartitions("depth", "prefix", "key")
        .select("depth", "prefix", "key", F.posexplode("chain").alias("place", "entry"))
        .select("depth", "prefix", "key", "place", "entry.*")
    )
    return materialize(owned, "text-index")


def _members(docs: DataFrame, text: str, key: str, capacity: int) -> DataFrame:
    """``id``, ``digest``, ``keep_id``, ``group_size`` and the number of rows alike in id and text."""
    plain = docs.select(F.col(key).alias("id"), normalized(F.col(text)).alias("text"))
    rows = plain.select("id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("digest"))
    entries = build_index(docs, text, key, capacity).select("key", "digest", "keep_id", "group_size")
    return rows.groupBy("key", "digest", "id").agg(F.count("*").alias("rows")).join(entries, ["key", "digest"]).drop("key")


def find_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", capacity: int = 10_000) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Exactly one row of each group of equal texts is kept, also where several rows share
    the smallest id.
    """
    members = _members(docs, text, key, capacity)
    return members.select("*", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))).alias("copy")).select(
        F.col("id").alias(key),
        "keep_id",
        "group_size",
        (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", capacity: int = 10_000) -> DataFrame:
    """One row of ``docs`` per different text, with all columns as they are."""
    keepers = materialize(
        _members(docs, text, key, capacity).where(F.col("id").eqNullSafe(F.col("keep_id"))), "kept-texts"
    ).select(F.col("id").alias("_id"), F.col("digest").alias("_keep"), "rows")
    marked = docs.withColumn("_digest", F.sha2(normalized(F.col(text)), 256))
    kept = marked.join(keepers, marked[key].eqNullSafe(keepers["_id"]) & (marked["_digest"] == keepers["_keep"]), "left_semi")
    if not keepers.where("rows > 1").isEmpty():
        # Only rows that repeat both id and text are left to thin out.
        kept = kept.dropDuplicates(["_digest"])
    return kept.select(*docs.columns)
