"""Merged sales, sales near a place, and changes of the outlier report, against brute force on small rows."""

import datetime as dt
import math
import random
import statistics

from pyspark.sql import functions as F

from lodestar.operators.houses import latest_sales, merge_sales, normalize_houses
from lodestar.operators.nearby import add_nearby_prices
from lodestar.operators.outlier_history import report_changes
from lodestar.plans import projects
from lodestar.schemas import HOUSE_FEATURES

SALE = "sale_id bigint, recorded_at timestamp, " + ", ".join(f"{c} double" for c in HOUSE_FEATURES) + ", price int"


def sale(sale_id, day, price, age=10.0):
    at = dt.datetime(2026, 1, day) if day else None
    return (sale_id, at, 3.0, age, 5.0, 1.0, 900.0, 2.5, 37.0, -122.0, price)


def test_later_complete_rows_replace_sales_in_any_portions(spark):
    history = latest_sales(normalize_houses(spark.createDataFrame([sale(1, None, 100), sale(1, None, 100), sale(2, None, 200), sale(3, None, None)], SALE)))
    first = [sale(1, 5, 110), sale(1, 9, None), sale(4, 2, 400)]
    second = [sale(1, 3, 105), sale(2, 4, 210), sale(2, 6, 220, age=None), sale(4, 2, 400)]

    def merged(*portions):
        table = history
        for rows in portions:
            table = merge_sales(table, spark.createDataFrame(rows, SALE))
        return {(r.sale_id, r.recorded_at and r.recorded_at.day, r.price) for r in table.collect()}

    expected = {(1, 5, 110.0), (2, 4, 210.0), (4, 2, 400.0)}
    assert merged(first + second) == expected
    assert merged(first, second) == expected
    assert merged(second, first) == expected


def test_sales_within_five_kilometres(spark):
    rng = random.Random(4)
    # Around a city, across the date line and at the pole.
    centres = [(37.7, -122.4), (10.0, 180.0), (89.99, 0.0)]
    spread = [(0.08, 0.08), (0.08, 0.08), (0.05, 180.0)]

    def place():
        (lat, lon), (a, b) = rng.choice(list(zip(centres, spread)))
        lon = lon + rng.uniform(-b, b)
        return round(min(lat + rng.uniform(-a, a), 90.0), 3), round(lon - 360 if lon > 180 else lon, 3)

    sales = [(*place(), float(rng.randrange(100, 999))) for _ in range(300)]
    listings = [(i, *place()) for i in range(60)] + [(60, 0.0, 0.0), (61, 999.0, 5.0)]

    def km(a, b, c, d):
        a, b, c, d = map(math.radians, (a, b, c, d))
        return 6371 * math.acos(max(-1, min(1, math.sin(a) * math.sin(c) + math.cos(a) * math.cos(c) * math.cos(b - d))))

    expected = {}
    for i, lat, lon in listings:
        near = [price for a, b, price in sales if km(lat, lon, a, b) <= 5]
        expected[i] = (len(near), round(statistics.fmean(near), 6) if near else None)
    found = add_nearby_prices(
        spark.createDataFrame(listings, "id int, latitude double, longitude double"),
        spark.createDataFrame(sales, "latitude double, longitude double, label double"),
    )
    assert {r.id: (r.sales, r.mean_price and round(r.mean_price, 6)) for r in found.collect()} == expected
    assert sum(n > 0 for n, _ in expected.values()) > 30


def test_report_changes_follow_the_exports_one_by_one(spark):
    rng = random.Random(7)
    # The first export holds equal distances only, so it has no spread.
    rows = [(1, p, 5.0) for p in range(4)]
    for export in range(2, 9):
        rows += [(export, p, rng.choice([1.0, 2.0, 3.0, 1e6 + p, 3e6])) if rng.random() < 0.1 else (export, p, rng.uniform(0, 9)) for p in rng.sample(range(60), 25)]
    known, reported, expected = {}, set(), {}
    for export in range(1, 9):
        known |= {p: d for e, p, d in rows if e == export}
        mean, spread = statistics.fmean(known.values()), statistics.stdev(known.values())
        now = {p for p, d in known.items() if spread and abs(d - mean) / spread > 2}
        expected |= {(export, p): "entered" for p in now - reported} | {(export, p): "left" for p in reported - now}
        reported = now
    found = report_changes(spark.createDataFrame(rows, "export_id bigint, projectid bigint, distance double")).collect()
    assert {(r.export_id, r.projectid): r.change for r in found} == expected
    assert "left" in expected.values()


def test_shares_explain_each_reported_project(spark, data_root):
    tables = f"{data_root}/sf0.001"
    found = projects.explain_project_outliers(spark, tables).groupBy("projectid").agg(F.sum("share").alias("sum"), F.count("*").alias("fields")).collect()
    assert {r.projectid for r in found} == {r.projectid for r in projects.project_outliers_fixed_centres(spark, tables).collect()}
    assert all(r.fields == 9 and (r.sum is None or abs(r.sum - 1) < 1e-9) for r in found)
