"""Listing messages: payload text, decoding and validation, redelivery and versions.

A listing message is a topic record whose value holds one JSON object describing a
house. Decoding follows these rules:

* The value is UTF-8 text holding one JSON object; white space around it and text
  after its closing brace are ignored; single-quoted strings and unquoted names are
  accepted. A NULL or empty value, a non-object or malformed JSON fails as a whole.
* Names match exactly, case included; other names are ignored; a repeated name
  takes its last value.
* The eight feature names are required. Each value must be a JSON number or a
  string holding one; missing, NULL, arrays, objects and other text fail.
  houseAge, numberOfRooms and numberOfBedrooms are truncated toward zero and fail
  outside the 32-bit range.
* price is optional: absent or NULL gives 0.0, anything else must be a number as
  above.

Decoding runs in the JVM with ``from_json`` into text fields, then strict numeric
checks, so it works the same on tables and streams.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.functions.numbers import json_number, truncate_to_int
from lodestar.functions.plan import parse_once
from lodestar.schemas import HOUSE_FEATURES, HOUSE_INT_FIELDS, HOUSE_LABEL, MESSAGE_KEY

PAYLOAD = "value"
CORRUPT = "_corrupt"
LISTING_ID = "listingId"

# Every field is read as text: a JSON number arrives as its digits, a string as its
# content, an array or object as its JSON text, so the numeric check below sees
# each case.
_FIELDS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in HOUSE_FEATURES + [HOUSE_LABEL]]
    + [T.StructField(LISTING_ID, T.StringType()), T.StructField(CORRUPT, T.StringType())]
)
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "true",
    "allowUnquotedFieldNames": "true",
}

DECODED_COLUMNS = HOUSE_FEATURES + [HOUSE_LABEL]


def message_text(messages: DataFrame) -> DataFrame:
    """Each record's payload bytes decoded as UTF-8 text; metadata is dropped."""
    return messages.select(F.col("value").cast("string").alias("value"))


def _parsed(messages: DataFrame) -> DataFrame:
    text = F.col("value").cast("string")
    return messages.withColumn("_text", text).withColumn("_json", F.from_json(F.col("_text"), _FIELDS_SCHEMA, _JSON_OPTIONS))


def _field(name: str) -> Column:
    return F.col("_json").getField(name)


def decode_fields(messages: DataFrame) -> DataFrame:
    """Decode every record, keeping all input columns.

    Adds the eight typed house columns, price, listingId (NULL unless the JSON holds
    a string there) and ``field``: NULL for a record that decodes, else the first
    failing name in the order value, mediumIncome, houseAge, numberOfRooms,
    numberOfBedrooms, population, averageOccupation, latitude, longitude, price.
    """
    parsed = _parsed(messages)
    payload_ok = (
        F.col("_text").isNotNull()
        & F.col("_text").rlike(r"^\s*\{")
        & F.col("_json").isNotNull()
        & _field(CORRUPT).isNull()
    )
    typed = []
    for name in HOUSE_FEATURES:
        number = json_number(_field(name))
        typed.append((truncate_to_int(number) if name in HOUSE_INT_FIELDS else number).alias(name))
    price_text = _field(HOUSE_LABEL)
    typed.append(F.when(price_text.isNull(), F.lit(0.0)).otherwise(json_number(price_text)).alias(HOUSE_LABEL))
    # Text that could be another JSON value is a string if a quote opens it in the payload.
    other = _field(LISTING_ID).rlike(r"^(?:[-+.\d\[{]|true$|false$|NaN$|Infinity$)")
    opening = F.regexp_extract("_text", rf"(?s)^.*(?<![\w]){LISTING_ID}[\"']?\s*:\s*(.)", 1)
    listing_id = F.when(~other | opening.isin('"', "'"), _field(LISTING_ID))
    staged = parsed.select("*", payload_ok.alias("_ok"), *typed, listing_id.alias(LISTING_ID))
    fault = F.when(~F.col("_ok"), F.lit(PAYLOAD))
    for name in DECODED_COLUMNS:
        fault = fault.when(F.col(name).isNull(), F.lit(name))
    return parse_once(staged.withColumn("field", fault).drop("_text", "_json", "_ok"))


def dedupe_records(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Redelivered copies of a record are identical in every column, so dropping
    duplicate rows is the same as keeping one row per record key. Grouping on all
    columns runs as a hash aggregate that also combines copies map-side before the
    shuffle (keeping "one row per key" with differing other columns would need a
    sort-based aggregate).
    """
    return messages.distinct()


def decoded_listings(decoded: DataFrame) -> DataFrame:
    """Records that decode: record key and the typed house columns."""
    return decoded.where(F.col("field").isNull()).select(*MESSAGE_KEY, *DECODED_COLUMNS)


def failed_listings(decoded: DataFrame) -> DataFrame:
    """Records that fail: record key and the first failing field."""
    return decoded.where(F.col("field").isNotNull()).select(*MESSAGE_KEY, "field")


def decode_listings(messages: DataFrame) -> DataFrame:
    """Typed house records of the distinct records that decode."""
    return decoded_listings(dedupe_records(decode_fields(messages).select(*MESSAGE_KEY, *DECODED_COLUMNS, "field")))


def check_listing_messages(messages: DataFrame) -> DataFrame:
    """Validation report: distinct records that fail, with the first failing field."""
    return failed_listings(dedupe_records(decode_fields(messages).select(*MESSAGE_KEY, "field")))


def require_decodable(decoded: DataFrame) -> DataFrame:
    """Pass decoded records through, failing the job at the first one that did not decode.

    The error names the failing field. The check is a filter, so it runs for every
    row the query reads; rows that pass are unchanged.
    """
    message = F.concat(
        F.lit("undecodable listing record at topic "),
        F.col("topic"),
        F.lit(", partition "),
        F.col("partition").cast("string"),
        F.lit(", offset "),
        F.col("offset").cast("string"),
        F.lit(": field "),
        F.col("field"),
    )
    checked = F.when(F.col("field").isNull(), F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
    return decoded.where(checked)


def feed_name(key: Column | None = None) -> Column:
    """The sending feed: the record key as UTF-8 text (NULL keys stay NULL)."""
    return (F.col("key") if key is None else key).cast("string")


def latest_versions(decoded: DataFrame) -> DataFrame:
    """Newest decodable record of each listingId, and how many distinct records it has.

    Newest is the latest timestamp, then the larger partition, then the larger
    offset, then the topic whose name comes last. Copies of a record are combined first; the per-listing aggregate then
    runs with map-side partial aggregation, so a hot listing costs one row per task.
    """
    accepted = decoded.where(F.col("field").isNull() & F.col(LISTING_ID).isNotNull())
    records = dedupe_records(accepted.select(LISTING_ID, *MESSAGE_KEY, "timestamp"))
    order = F.struct("timestamp", "partition", "offset", "topic")
    newest = F.max_by(F.struct("topic", "partition", "offset", "timestamp"), order)
    out = records.groupBy(LISTING_ID).agg(newest.alias("_newest"), F.count(F.lit(1)).alias("versions"))
    return out.select(
        LISTING_ID,
        F.col("_newest.topic").alias("topic"),
        F.col("_newest.partition").alias("partition"),
        F.col("_newest.offset").alias("offset"),
        F.col("_newest.timestamp").alias("timestamp"),
        "versions",
    )


def listing_id_sketches(decoded: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per feed, an HLL sketch of the string listingIds of the records that decode.

    Sketches are small and mergeable: a day's sketches can be stored and later
    unioned with other days' without revisiting the records. With 2^14 buckets the
    relative error is about 1%, and small counts are exact in practice.
    """
    accepted = decoded.where(F.col("field").isNull() & F.col(LISTING_ID).isNotNull())
    return accepted.groupBy(feed_name().alias("feed")).agg(F.hll_sketch_agg(LISTING_ID, lg_k).alias("sketch"))


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Per feed, the estimated number of distinct listings of one or more sets of sketches."""
    merged = sketches.groupBy("feed").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("feed", F.hll_sketch_estimate("sketch").cast("bigint").alias("listings"))
