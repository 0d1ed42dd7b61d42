"""Streaming jobs over record files: restart without loss or repeats, and stream equals batch."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lodestar.operators import listings as L
from lodestar.plans import listings
from lodestar.schemas import LISTINGS_TOPIC, MESSAGE_SCHEMA
from lodestar.sources.listing_messages import subscribe_files
from lodestar.streaming import listing_streams as S
from lodestar.streaming.runner import await_query, read_batches, to_batch_folders, totals, write_new_records
from lodestar.streaming.seen_offsets import NewRecordsOnly

T0 = dt.datetime(2026, 3, 2, 0, 0)


def listing(i, **changes):
    # Made-up listing body for the test.
    body = {
        "listingId": f"L-{i % 7}",
        "mediumIncome": 2 + (i % 5),
        "houseAge": 10 + i % 30,
        "numberOfRooms": 4.5 + (i % 3),
        "numberOfBedrooms": 1.2,
        "population": 800 + i,
        "averageOccupation": 2.5,
        "latitude": 34.0 + (i % 4) / 10,
        "longitude": -118.0,
    }
    body.update(changes)
    return json.dumps(body).encode()


def record(i, hours=0.0, value=None, topic=LISTINGS_TOPIC, key=None):
    key = key if key is not None else f"feed-{i % 3}".encode() if i % 4 else None
    value = value if value is not None else listing(i)
    return (key, value, topic, i % 2, i, T0 + dt.timedelta(hours=hours), 0)


def batches():
    # Record files made up for the test, with copies, a broken payload and late records.
    first = [record(i, hours=i) for i in range(0, 12)]
    first.append(record(3, hours=3))  # redelivered copy in the same file
    second = [record(i, hours=i) for i in range(12, 20)]
    second.append(record(5, hours=5))  # redelivered copy of a record from the first file
    second.append(record(20, hours=-100, value=b"<html>oops</html>"))  # a late, broken record
    second.append(record(21, topic="listings.replay"))
    third = [record(i, hours=i * 3) for i in range(22, 30)]
    third.append(record(30, hours=40 - 24 * 6, value=listing(30, houseAge=[1])))  # six days late
    third += [record(i, hours=i - 24 * 90) for i in range(31, 36)]  # a partition three months behind
    return [first, second, third]


@pytest.fixture()
def record_folder(spark, tmp_path):
    folder = tmp_path / "records"

    def add(i, rows):
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(str(folder / f"part-{i}"))

    return folder, add


def all_records(spark, parts):
    rows = [r for part in parts for r in part]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def stream(spark, folder):
    return subscribe_files(spark, f"{folder}/*", LISTINGS_TOPIC, max_files_per_trigger=1)


def test_restarted_stream_writes_every_record_once(spark, tmp_path, record_folder, same_rows):
    folder, add = record_folder
    parts = batches()
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for i, part in enumerate(parts):
        add(i, part)
        decoded = S.decoded_stream(stream(spark, folder))
        valid = decoded.where(F.col("field").isNull()).select("topic", "partition", "offset", *L.DECODED_COLUMNS)
        await_query(write_new_records(valid, to_batch_folders(out), checkpoint))
    # A run with nothing new adds nothing.
    await_query(write_new_records(S.decoded_stream(stream(spark, folder)).where("field IS NULL").select(
        "topic", "partition", "offset", *L.DECODED_COLUMNS), to_batch_folders(out), checkpoint))
    expected = L.decode_listings(all_records(spark, parts)).where(F.col("topic") == LISTINGS_TOPIC)
    same_rows(read_batches(spark, out).collect(), expected.collect())


def test_feed_and_hour_counts_match_batch(spark, tmp_path, record_folder, same_rows):
    folder, add = record_folder
    parts = batches()
    feed_log, hour_log = str(tmp_path / "feeds"), str(tmp_path / "hours")
    for i, part in enumerate(parts):
        add(i, part)
        await_query(write_new_records(S.decoded_stream(stream(spark, folder)), to_batch_folders(feed_log, S.counts_by_feed), str(tmp_path / "c1")))
        await_query(write_new_records(S.decoded_stream(stream(spark, folder)), to_batch_folders(hour_log, S.hourly_counts), str(tmp_path / "c2")))
    batch = L.dedupe_records(L.decode_fields(all_records(spark, parts)).withColumn("feed", L.feed_name())).where(
        F.col("topic") == LISTINGS_TOPIC
    )
    valid = F.col("field").isNull()
    expected_feeds = batch.groupBy("feed").agg(F.count(F.lit(1)), F.count_if(valid), F.count_if(~valid))
    same_rows(totals(spark, feed_log, "feed", ["records", "valid", "rejected"]).collect(), expected_feeds.collect())
    expected_hours = batch.groupBy(F.date_trunc("hour", "timestamp")).agg(F.count(F.lit(1)), F.count_if(valid))
    same_rows(totals(spark, hour_log, "window_start", ["records", "valid"]).collect(), expected_hours.collect())


def test_quarantine_keeps_raw_value_and_field(spark, tmp_path, record_folder):
    folder, add = record_folder
    for i, part in enumerate(batches()):
        add(i, part)
    out = str(tmp_path / "quarantine")
    decoded = S.decoded_stream(stream(spark, folder), with_payload=True)
    await_query(write_new_records(decoded, to_batch_folders(out, S.quarantined_listings), str(tmp_path / "c")))
    got = {(r.offset, r.field, r.value) for r in spark.read.parquet(out).collect()}
    assert got == {(20, "value", b"<html>oops</html>"), (30, "houseAge", listing(30, houseAge=[1]))}


def test_stream_prices_equal_batch_prices(spark, data_root, same_rows):
    from lodestar.plans import listings as plans

    tables = f"{data_root}/sf0.001"
    streamed = plans.stream_price_predictions(spark, tables).collect()
    batch = plans.score_listings_batch(spark, tables).where(F.col("topic") == LISTINGS_TOPIC).collect()
    same_rows(streamed, batch)


def test_stopped_stream_resumes_where_it_was(spark, data_root, same_rows, monkeypatch):
    from lodestar.plans import listings as plans

    runs = []

    def noted(*args, **options):
        runs.append(write_new_records(*args, **options))
        return runs[-1]

    monkeypatch.setattr(plans, "write_new_records", noted)
    written = plans.write_listing_stream(spark, f"{data_root}/sf0.001")
    batch = plans.decode_listings(spark, f"{data_root}/sf0.001").where(F.col("topic") == LISTINGS_TOPIC)
    same_rows(written.collect(), batch.collect())
    # Both runs had records to write.
    assert len(runs) == 2 and all(sum(p.numInputRows for p in run.recentProgress) > 0 for run in runs)


def test_a_batch_that_is_run_again_hands_on_the_same_records(spark, tmp_path):
    """Also where the remembered offsets have just been united, and across the borders of bitmaps."""
    given = []
    once = NewRecordsOnly(lambda new, batch_id: given.append(sorted(r.offset for r in new.collect())), str(tmp_path / "seen"), unite_every=2)
    offsets = [[0, 1, 7, 8, 32768, 32768], [32769, 1, 9], [5_000_000_000, 0, 10], [7, 11, 32769], [5_000_000_000, 12]]
    wanted = [[0, 1, 7, 8, 32768], [9, 32769], [10, 5_000_000_000], [11], [12]]
    for batch_id, own in enumerate(offsets):
        batch = spark.createDataFrame([("t", 0, offset) for offset in own], "topic string, partition int, offset bigint")
        once(batch, batch_id)
        once(batch, batch_id)
    assert given == [own for own in wanted for _ in range(2)]
    # The same offsets of another partition or topic are other records.
    others = spark.createDataFrame([("t", 1, 0), ("T", 0, 0), ("t", 0, 0)], "topic string, partition int, offset bigint")
    once(others, 5)
    assert given[-1] == [0, 0]


def test_remembered_offsets_are_small(spark, tmp_path):
    million = spark.range(1_000_000).selectExpr("'t' AS topic", "0 AS partition", "id AS offset")
    NewRecordsOnly(lambda new, batch_id: None, str(tmp_path / "seen"))(million, 0)
    assert sum(file.stat().st_size for file in (tmp_path / "seen").rglob("*.parquet")) < 200_000


def test_a_busy_partition_is_laid_out_in_many_files(spark, tmp_path):
    # Made-up records, all in one topic partition.
    records = spark.range(3000).selectExpr("'t' AS topic", "0 AS partition", "id AS offset")
    per_batch = listings.lay_out_topic(records, str(tmp_path / "topic"), file_records=100)
    assert per_batch == 5
    files = spark.read.parquet(str(tmp_path / "topic")).groupBy("_metadata.file_path").count().collect()
    assert len(files) == 30 and max(r["count"] for r in files) < 200 and sum(r["count"] for r in files) == 3000
