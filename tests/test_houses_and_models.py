"""Sale-history normalisation and validation, the CSV round trip, and model laws."""

import math

import pytest
from pyspark.sql import functions as F

from lodestar.operators.clustering import fit_kmeans
from lodestar.operators.houses import house_features, normalize_houses, rejected_houses, usable_houses
from lodestar.plans import projects
from lodestar.schemas import HOUSE_COLUMNS, HOUSE_FEATURES
from lodestar.sources.house_history import read_history_csv, write_history_csv

# Sale rows built in these tests are made up for the tests.
HISTORY = "sale_id BIGINT, " + ", ".join(f"{c} DOUBLE" for c in HOUSE_FEATURES) + ", price INT"


def history(spark, rows):
    return spark.createDataFrame(rows, HISTORY)


def test_normalisation_truncates_counts_toward_zero(spark):
    rows = [(1, 3.2, 6.98, -6.98, 2.5, 100.0, 2.0, 34.0, -118.0, 100000), (2, 3.2, 3e9, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, None)]
    got = {r.sale_id: r for r in normalize_houses(history(spark, rows)).collect()}
    assert (got[1].houseAge, got[1].numberOfRooms, got[1].numberOfBedrooms, got[1].price) == (6, -6, 2, 100000.0)
    assert got[2].houseAge is None and got[2].price is None


def test_validation_names_first_missing_field_and_keeps_repeats(spark):
    rows = [
        (1, None, None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1),
        (1, None, None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1),
        (2, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, None),
        (3, 1.0, 1e10, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 5),
        (4, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 5),
    ]
    normalized = normalize_houses(history(spark, rows))
    got = sorted(tuple(r) for r in rejected_houses(normalized).collect())
    assert got == [(1, "mediumIncome"), (1, "mediumIncome"), (2, "price"), (3, "houseAge")]
    assert [r.sale_id for r in usable_houses(normalized).collect()] == [4]


def test_house_features_one_row_per_sale(spark):
    rows = [(7, 1.5, 2.9, 3.9, 1.1, 10.0, 2.0, 33.0, -117.0, 9)] * 2
    got = house_features(usable_houses(normalize_houses(history(spark, rows)))).collect()
    assert [(r.sale_id, r.features, r.label) for r in got] == [(7, [1.5, 2.0, 3.0, 1.0, 10.0, 2.0, 33.0, -117.0], 9.0)]


def test_csv_round_trip_binds_by_position(spark, tmp_path, same_rows):
    rows = [
        (1, 1.0e-4, 2.0, 3.5, None, 1.0e7, 2.0, 34.0, -118.0, 5),
        (2, 2.0, None, 3.25, 1.0, 5.0, 2.0, 34.0, -118.0, None),
        (2, 2.0, None, 3.25, 1.0, 5.0, 2.0, 34.0, -118.0, None),
    ]
    df = history(spark, rows)
    write_history_csv(df, str(tmp_path / "csv"))
    back = read_history_csv(spark, str(tmp_path / "csv"))
    assert back.columns == HOUSE_COLUMNS
    same_rows(back.collect(), df.select(*HOUSE_COLUMNS).collect())


@pytest.fixture(scope="module")
def sales(spark, data_root):
    from lodestar.sources.house_history import read_house_table

    table = read_house_table(spark, f"{data_root}/sf0.01/house_history.parquet")
    return usable_houses(normalize_houses(table)).cache()


def test_kmeans_laws(spark, data_root):
    current = projects.current_projects(spark, f"{data_root}/sf0.01").cache()
    cols = [F.col(c).cast("double").alias(c) for c in projects.PROJECT_FEATURES]
    points = current.select(*cols)
    centres = fit_kmeans(points, projects.PROJECT_FEATURES, k=6, seed=1)
    assert 1 <= len(centres) <= 6
    assert len({tuple(c) for c in centres}) == len(centres)
    bounds = points.agg(*[F.min(c) for c in points.columns], *[F.max(c) for c in points.columns]).first()
    n = len(points.columns)
    for c in centres:
        for i, x in enumerate(c):
            assert bounds[i] - 1e-6 <= x <= bounds[n + i] + 1e-6


def test_fixed_centre_projects_are_their_own_cluster(spark, data_root):
    got = projects.squared_distance_to_centre(spark, f"{data_root}/sf0.01")
    lowest = got.orderBy("projectid").limit(6).collect()
    assert [(r.cluster, r.distance) for r in lowest] == [(j, 0.0) for j in range(6)]
    assert got.where("distance < 0").count() == 0
