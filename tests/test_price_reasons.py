"""Contributions of features to a price add up to it, and name the features that matter."""

import random

import pytest
from pyspark.sql import functions as F
from lodestar.plans import listings
from lodestar.schemas import MESSAGE_KEY


def test_contributions_add_up_to_each_listings_price(spark, data_root):
    for tables in ("sf0.001", "odd"):
        found = listings.explain_listing_prices(spark, f"{data_root}/{tables}").persist()
        totals = found.groupBy(*MESSAGE_KEY).agg(
            F.count("*").alias("rows"), F.sum("contribution").alias("sum"), F.first("base").alias("base"), F.first("prediction").alias("prediction")
        )
        assert totals.count() == listings.decode_listings(spark, f"{data_root}/{tables}").count() > 0
        assert totals.where((F.col("rows") != 8) | (F.abs(F.col("base") + F.col("sum") - F.col("prediction")) > 1e-6 * F.col("prediction"))).count() == 0
        assert found.select("base").distinct().count() == 1
        found.unpersist()
