"""Queries without SQL statements of their results, checked against brute force or their laws."""

import math
import re

import numpy as np
from pyspark.sql import functions as F

from lodestar.operators import listings as L
from lodestar.plans import listings, projects
from lodestar.schemas import LISTINGS_TOPIC
from lodestar.sources.listing_messages import read_listing_table


def parse_vector_text(text: str) -> list[float]:
    if text.startswith("("):
        size, idx, vals = re.match(r"^\((\d+),\[(.*)\],\[(.*)\]\)$", text).groups()
        out = [0.0] * int(size)
        for i, v in zip(idx.split(","), vals.split(",")):
            out[int(i)] = float(v)
        return out
    return [float(v) for v in text[1:-1].split(",")]


def test_kmeans_outlier_report_laws(spark, data_root):
    rows = projects.detect_project_outliers(spark, f"{data_root}/sf0.01").collect()
    assert rows
    centres = {r.center for r in rows}
    assert len(centres) <= 6
    mean, stddev = rows[0].mean, rows[0].stddev
    for r in rows:
        f, c = parse_vector_text(r.features), parse_vector_text(r.center)
        assert len(f) == len(c) == 9
        assert math.isclose(r.distance, sum((a - b) ** 2 for a, b in zip(f, c)), rel_tol=1e-9, abs_tol=1e-6)
        assert (r.mean, r.stddev) == (mean, stddev)
        assert math.isclose(r.zscore, (r.distance - mean) / stddev, rel_tol=1e-12)
        assert abs(r.zscore) > 2


def test_streamed_tallies_match_batch(spark, data_root, same_rows):
    tables = f"{data_root}/sf0.001"
    messages = read_listing_table(spark, f"{tables}/listing_messages.parquet").where(F.col("topic") == LISTINGS_TOPIC)
    records = L.dedupe_records(L.decode_fields(messages).select("topic", "partition", "offset", "timestamp", "key", "field"))
    valid = F.col("field").isNull()
    by_feed = records.groupBy(F.col("key").cast("string")).agg(F.count(F.lit(1)), F.count_if(valid), F.count_if(~valid))
    same_rows(listings.listing_counts_by_feed(spark, tables).select("feed", "records", "valid", "rejected").collect(), by_feed.collect())
    by_hour = records.groupBy(F.date_trunc("hour", "timestamp")).agg(F.count(F.lit(1)), F.count_if(valid))
    same_rows(listings.hourly_listing_counts(spark, tables).select("window_start", "records", "valid").collect(), by_hour.collect())
    priced = listings.score_listings_batch(spark, tables).where(F.col("topic") == LISTINGS_TOPIC)
    keyed = priced.join(messages.select("topic", "partition", "offset", F.col("key").cast("string").alias("feed")).distinct(), ["topic", "partition", "offset"])
    per_feed = keyed.groupBy("feed").agg(F.count(F.lit(1)), F.avg("prediction"))
    same_rows(listings.stream_price_by_feed(spark, tables).select("feed", "listings", "mean_prediction").collect(), per_feed.collect())


def test_price_gap_by_feed_matches_per_listing_gaps(spark, data_root):
    tables = f"{data_root}/sf0.001"
    per_feed = {r.feed: r for r in listings.listing_price_gap_by_feed(spark, tables).collect()}
    gaps = listings.listing_price_gaps(spark, tables).toPandas()
    keys = read_listing_table(spark, f"{tables}/listing_messages.parquet").select(
        "topic", "partition", "offset", F.col("key").cast("string").alias("feed")
    ).distinct().toPandas()
    merged = gaps.merge(keys, on=["topic", "partition", "offset"])
    assert sum(r.listings for r in per_feed.values()) == len(merged)
    for feed, group in merged.groupby("feed", dropna=False):
        row = per_feed[None if feed is None or feed != feed else feed]
        assert row.listings == len(group)
        assert row.over_priced == int((group.price > group.prediction * 1.3).sum())
        rel = sorted((group.prediction - group.price) / group.price)
        assert row.median_relative_gap in rel


def test_price_model_drift_matches_per_listing_gaps(spark, data_root):
    import pandas as pd

    tables = f"{data_root}/sf0.001"
    weekly = {r.week_start: r for r in listings.price_model_drift(spark, tables).collect()}
    gaps = listings.listing_price_gaps(spark, tables).toPandas()
    times = read_listing_table(spark, f"{tables}/listing_messages.parquet").select(
        "topic", "partition", "offset", "timestamp"
    ).distinct().toPandas()
    merged = gaps.merge(times, on=["topic", "partition", "offset"])
    merged["week"] = pd.to_datetime(merged.timestamp).dt.tz_localize(None).dt.to_period("W-SUN").dt.start_time
    assert sum(r.listings for r in weekly.values()) == len(merged)
    for week, group in merged.groupby("week"):
        row = weekly[week.to_pydatetime()]
        assert row.listings == len(group)
        assert row.median_relative_gap in set((group.prediction - group.price) / group.price)
