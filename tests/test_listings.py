"""Decoding and validating listing messages, redelivery, versions and lateness."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodestar.operators import listings as L
from lodestar.operators.lateness import late_records
from lodestar.schemas import MESSAGE_SCHEMA

# A made-up listing used as the base of every case below.
BASE = {
    "listingId": "L-1",
    "mediumIncome": 4.61,
    "houseAge": 17,
    "numberOfRooms": 5,
    "numberOfBedrooms": 2,
    "population": 1184,
    "averageOccupation": 2.4,
    "latitude": 36.12,
    "longitude": -119.87,
}
T0 = dt.datetime(2026, 3, 2, 12, 0)


def message(**changes):
    body = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            body.pop(k, None)
        else:
            body[k] = v
    return json.dumps(body)


def records(spark, values, key=b"feed-1"):
    rows = [
        (key, None if v is None else v.encode("utf-8"), "listings.incoming", 0, i, T0 + dt.timedelta(minutes=i), 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def decode_one(spark, value):
    row = L.decode_fields(records(spark, [value])).collect()[0]
    return row


# Payloads below are made up for the test; many are malformed on purpose.
CASES = [
    (message(), None, {"price": 0.0, "houseAge": 17, "numberOfRooms": 5}),
    (message(price=None), None, {"price": 0.0}),
    (message(price=250000), None, {"price": 250000.0}),
    (message(numberOfRooms=5.75), None, {"numberOfRooms": 5}),
    (message(numberOfRooms="5.75"), None, {"numberOfRooms": 5}),
    (message(houseAge=-5.75), None, {"houseAge": -5}),
    (message(houseAge=17.0), None, {"houseAge": 17}),
    (message(houseAge="17"), None, {"houseAge": 17}),
    (message(mediumIncome="  3.5 "), None, {"mediumIncome": 3.5}),
    (message(extra={"a": [1, 2]}), None, {"houseAge": 17}),
    ("  " + message() + "  trailing text", None, {"houseAge": 17}),
    ("{'mediumIncome': 4.61, houseAge: 17, numberOfRooms: 5, numberOfBedrooms: 2, population: 1184, "
     "averageOccupation: 2.4, latitude: 36.12, longitude: -119.87}", None, {"houseAge": 17}),
    (message()[:-1] + ', "houseAge": 40}', None, {"houseAge": 40}),
    (message(population="+5"), "population", {}),
    (message(population="007"), "population", {}),
    (message(population=".5"), "population", {}),
    (message(population="5."), "population", {}),
    (message(population="1e999"), "population", {}),
    (message().replace("1184", "1e999"), "population", {}),
    (message(latitude=...), "latitude", {}),
    (message(latitude=None), "latitude", {}),
    (message(latitude=..., Latitude=36.12), "latitude", {}),
    (message(houseAge=3000000000), "houseAge", {}),
    (message(houseAge=[17]), "houseAge", {}),
    (message(houseAge=True), "houseAge", {}),
    (message(population="many"), "population", {}),
    (message(price="abc"), "price", {}),
    (message(price=""), "price", {}),
    (message(mediumIncome=..., latitude=...), "mediumIncome", {}),
    ("not json", "value", {}),
    ("[" + message() + "]", "value", {}),
    (message()[:40], "value", {}),
    ("<html><body>Service Unavailable</body></html>", "value", {}),
    ("", "value", {}),
    (None, "value", {}),
    ("null", "value", {}),
]


@pytest.mark.parametrize("value, field, expected", CASES)
def test_decode_rules(spark, value, field, expected):
    row = decode_one(spark, value)
    assert row.field == field
    for k, v in expected.items():
        assert row[k] == v


def test_listing_id_only_when_a_string(spark):
    rows = L.decode_fields(records(spark, [message(), message(listingId=17), message(listingId=...)])).collect()
    assert [r.listingId for r in rows] == ["L-1", None, None]


def test_every_distinct_record_is_decoded_or_reported_once(spark):
    values = [c[0] for c in CASES]
    df = records(spark, values)
    df = df.unionByName(df.limit(5))  # redelivered copies
    decoded = L.decode_listings(df).collect()
    failed = L.check_listing_messages(df).collect()
    keys = [(r.topic, r.partition, r.offset) for r in decoded + failed]
    assert len(keys) == len(set(keys)) == len(values)
    assert len(failed) == sum(1 for c in CASES if c[1] is not None)


def test_strict_decoding_fails_naming_the_field(spark):
    df = L.decode_fields(records(spark, [message(), message(latitude=...)]))
    with pytest.raises(Exception, match="field latitude"):
        L.require_decodable(df).collect()
    clean = L.decode_fields(records(spark, [message(), message(houseAge=5)]))
    assert L.require_decodable(clean).count() == 2


def test_message_text_keeps_payload_unchanged(spark):
    values = ["  Spaced  ", "", None, "Crème brûlée 🏠"]
    got = [r.value for r in L.message_text(records(spark, values)).collect()]
    assert got == values


def test_latest_versions(spark):
    rows = [
        (b"k", message(listingId="A").encode(), "listings.incoming", 0, 1, T0, 0),
        (b"k", message(listingId="A").encode(), "listings.incoming", 1, 5, T0, 0),
        (b"k", message(listingId="A").encode(), "listings.incoming", 1, 5, T0, 0),
        (b"k", message(listingId="A").encode(), "listings.incoming", 0, 2, T0 - dt.timedelta(hours=1), 0),
        (b"k", message(listingId="A", latitude=...).encode(), "listings.incoming", 3, 9, T0 + dt.timedelta(days=1), 0),
        (b"k", message(listingId="B ").encode(), "listings.incoming", 0, 3, T0, 0),
    ]
    got = {r.listingId: r for r in L.latest_versions(L.decode_fields(spark.createDataFrame(rows, MESSAGE_SCHEMA))).collect()}
    assert set(got) == {"A", "B "}
    assert (got["A"].partition, got["A"].offset, got["A"].versions) == (1, 5, 3)
    assert got["B "].versions == 1


def test_late_records_match_a_whole_partition_scan(spark):
    # Offsets jump and timestamps wander; a tiny block size forces many blocks.
    rows = []
    for p in range(3):
        t = T0
        offset = 0
        for i in range(200):
            offset += 1 + (i * 7 + p) % 3
            step = [30, -90, 20, -3000, 10, -400000][(i * 5 + p) % 6]
            t = t + dt.timedelta(minutes=step % 97) if step > 0 else t + dt.timedelta(seconds=step)
            rows.append(("listings.incoming", p, offset, t))
    df = spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP")
    got = sorted(tuple(r) for r in late_records(df, block=8).collect())
    w = Window.partitionBy("topic", "partition").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    brute = df.withColumn("m", F.max("timestamp").over(w))
    delay = F.unix_micros("m") - F.unix_micros("timestamp")
    expected = brute.where(delay > 3600 * 1_000_000).select(
        "topic", "partition", "offset", "timestamp", F.floor(delay / 1_000_000).cast("bigint")
    )
    assert got == sorted(tuple(r) for r in expected.collect())
    assert len(got) > 10


def test_quarantine_rows_match_the_validation_report(spark, data_root):
    from lodestar.plans import listings as plans

    tables = f"{data_root}/odd"
    quarantine = plans.listing_quarantine(spark, tables)
    report = plans.check_listing_messages(spark, tables)
    assert sorted(quarantine.select("topic", "partition", "offset", "field").collect()) == sorted(report.collect())


from tests_support_decode import brute_force_decode


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_decoding_matches_brute_force_on_standard_json(spark, data_root, scale):
    from lodestar.sources.listing_messages import read_listing_table

    table = read_listing_table(spark, f"{data_root}/{scale}/listing_messages.parquet")
    rows = L.decode_fields(table).select("value", "field", *L.DECODED_COLUMNS).collect()
    checked = 0
    for r in rows:
        if r.value is None or len(r.value) == 0:
            assert r.field == "value"
            continue
        expected = brute_force_decode(bytes(r.value))
        if expected is None:
            continue
        field, values = expected
        assert r.field == field, bytes(r.value)[:200]
        for k, v in values.items():
            assert r[k] == v, (k, bytes(r.value)[:200])
        checked += 1
    assert checked > 0.9 * len(rows)


def test_sketches_merge_across_runs(spark, data_root):
    from lodestar.sources.listing_messages import read_listing_table

    decoded = L.decode_fields(read_listing_table(spark, f"{data_root}/sf0.01/listing_messages.parquet"))
    whole = {r.feed: r.listings for r in L.distinct_estimates(L.listing_id_sketches(decoded)).collect()}
    first = L.listing_id_sketches(decoded.where("offset % 2 = 0"))
    second = L.listing_id_sketches(decoded.where("offset % 2 = 1"))
    merged = {r.feed: r.listings for r in L.distinct_estimates(first.unionByName(second)).collect()}
    assert merged == whole


LISTING_IDS = [
    ('"L-5"', "L-5"), ("'L-5'", "L-5"), ('"123"', "123"), ('"{x}"', "{x}"), ('"true"', "true"), ('""', ""), ('"-1"', "-1"),
    ("123", None), ("-1.5", None), ("true", None), ("null", None), ("[1]", None), ('{"a":1,"a":2}', None), ('{"a":"b"}', None),
]


def test_only_a_string_is_a_listing_id_and_none_rejects_a_record(spark):
    """Also an object that repeats a name, which other readers refuse."""
    payloads = [message(listingId=...)[:-1] + f', "listingId": {value}}}' for value, _ in LISTING_IDS]
    found = L.decode_fields(records(spark, payloads)).orderBy("offset").collect()
    assert [(r.field, r.listingId) for r in found] == [(None, wanted) for _, wanted in LISTING_IDS]
