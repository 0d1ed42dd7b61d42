"""Jobs that start in the middle of a topic, and that follow a folder of exports."""

import datetime as dt

from pyspark.sql import functions as F

from lodestar.jobs import export_folder
from lodestar.plans import listings
from lodestar.sources.listing_messages import first_offsets, subscribe
from lodestar.streaming.runner import append_to_files, await_query

RECORD = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def record(partition, offset, day):
    return (None, b"{}", "t", partition, offset, dt.datetime(2026, 5, day), 0)


def test_topic_read_from_a_time_on_across_restarts(spark, tmp_path):
    # Partition 0 has an old record behind the first new one; partition 1 has only old ones.
    rows = [record(0, 3, 1), record(0, 4, 20), record(0, 5, 2), record(1, 0, 1), record(1, 1, 3)]
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    spark.createDataFrame(rows, RECORD).write.parquet(topic)

    def run():
        records = subscribe(spark, "t", None, topic, "2026-05-10", kept_at=f"{out}/start")
        await_query(append_to_files(records.select("partition", "offset"), f"{out}/records", f"{out}/checkpoint"))
        return {tuple(r) for r in spark.read.parquet(f"{out}/records").collect()}

    assert run() == {(0, 4), (0, 5)}
    spark.createDataFrame([record(0, 6, 30), record(1, 2, 4), record(2, 0, 5)], RECORD).write.mode("append").parquet(topic)
    assert run() == {(0, 4), (0, 5), (0, 6), (1, 2), (2, 0)}
    records = spark.read.parquet(topic)
    assert {tuple(r) for r in first_offsets(records, "t", "latest").collect()} == {(0, 7), (1, 3), (2, 1)}
    assert {tuple(r) for r in first_offsets(records, "t", '{"t": {"0": 5}}').collect()} == {(0, 5)}


def test_prices_from_june_on(spark, data_root):
    tables = f"{data_root}/sf0.001"
    key = ["topic", "partition", "offset"]
    messages = spark.read.parquet(f"{tables}/listing_messages.parquet").where("topic = 'listings.incoming'")
    first = messages.where(F.col("timestamp") >= "2026-06-01").groupBy("partition").agg(F.min("offset").alias("first"))
    decoded = listings.decode_listings(spark, tables).where("topic = 'listings.incoming'")
    expected = decoded.join(first, "partition").where("offset >= first").select(key)
    found = listings.price_listings_from_position(spark, tables)
    assert sorted(found.select(key).collect()) == sorted(expected.collect()) != []


def test_exports_merge_in_any_order_of_arrival(spark, tmp_path):
    # Made-up projects; the last line of a project in a file counts, unless a cell is missing.
    folder, out = tmp_path / "exports", str(tmp_path / "projects")
    folder.mkdir()

    def export(number, *rows):
        lines = [f'{p},1,0.5,{days},40,"1000",500,900,3,{tasks}' for p, days, tasks in rows]
        (folder / f"{number}.csv").write_text("\n".join(["any,header", *lines, ""]))

    def current():
        await_query(export_folder.follow(spark, str(folder), out, max_files=1))
        return {r.projectid: r.project_duration_days for r in export_folder.current_projects(spark, out).collect()}

    export(12, (1, 120, 3), (1, 121, 3), (2, 122, "n/a"))
    assert current() == {1: 121}
    export(11, (1, 110, 3), (2, 111, 3))
    export(9, (2, 90, 3), (3, 91, 3))
    assert current() == {1: 121, 2: 111, 3: 91}
    rejected = spark.read.parquet(f"{out}/rejected").collect()
    assert [(r.file[-6:], r.field) for r in rejected] == [("12.csv", "taskcount")]
