"""Approximate answers stay within their stated error bounds."""

from pyspark.sql import functions as F

from lodestar.operators import listings as L
from lodestar.plans import listings, projects
from lodestar.schemas import LISTINGS_TOPIC
from lodestar.sources.listing_messages import read_listing_table


def test_distinct_listings_per_feed_within_bounds(spark, data_root):
    tables = f"{data_root}/sf0.1"
    estimates = {r.feed: r.listings for r in listings.approx_distinct_listings_per_feed(spark, tables).collect()}
    messages = read_listing_table(spark, f"{tables}/listing_messages.parquet").where(F.col("topic") == LISTINGS_TOPIC)
    decoded = L.decode_fields(messages).where("field IS NULL AND listingId IS NOT NULL")
    exact = {r.feed: r.n for r in decoded.groupBy(L.feed_name().alias("feed")).agg(F.countDistinct("listingId").alias("n")).collect()}
    assert set(estimates) == set(exact)
    for feed, n in exact.items():
        if n < 100:
            assert estimates[feed] == n, feed
        else:
            assert abs(estimates[feed] - n) <= 0.05 * n, feed
    assert max(exact.values()) >= 100


def test_distance_quantiles_have_small_rank_error(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = {r.q: r.distance for r in projects.distance_quantiles_approx(spark, tables).collect()}
    distances = sorted(r.distance for r in projects.squared_distance_to_centre(spark, tables).collect())
    n = len(distances)
    for q, value in got.items():
        assert value in distances
        ranks = [i + 1 for i, d in enumerate(distances) if d == value]
        assert min(abs(r - q * n) for r in ranks) <= 0.001 * n + 1
