"""Vector text, squared distances, nearest centres and z-score thresholds."""

import pytest
from pyspark.sql import functions as F

from lodestar.functions.vectors import squared_distance, vector_text
from lodestar.operators import outliers as O


def texts(spark, vectors, force_dense=False):
    df = spark.createDataFrame([([float(x) for x in v],) for v in vectors], "v ARRAY<DOUBLE>")
    size = len(vectors[0])
    expr = vector_text([F.col("v").getItem(i) for i in range(size)], force_dense)
    return [r[0] for r in df.select(expr).collect()]


def test_dense_and_sparse_text(spark):
    got = texts(
        spark,
        [
            [1, 0.5, 10, 5, 25000000, 100, 100, 2, 3],
            [0, 0, 10, 0, 0, 0, 0, 2, 3],
            [0, 0, 10, 0, 1, 0, 0, 2, 3],
            [0, 0, 10, 0, 1, 1, 0, 2, 3],
            [0.0001, 0.001, 1e7, 9999999.0, -0.0, 0, 0, 0, 0],
        ],
    )
    assert got[0] == "[1.0,0.5,10.0,5.0,2.5E7,100.0,100.0,2.0,3.0]"
    assert got[1] == "(9,[2,7,8],[10.0,2.0,3.0])"
    assert got[2] == "(9,[2,4,7,8],[10.0,1.0,2.0,3.0])"
    assert got[3] == "[0.0,0.0,10.0,0.0,1.0,1.0,0.0,2.0,3.0]"
    assert got[4] == "(9,[0,1,2,3],[1.0E-4,0.001,1.0E7,9999999.0])"


def test_forced_dense_text(spark):
    assert texts(spark, [[0, 0, 10, 0, 0, 0, 0, 2, 3]], True) == ["[0.0,0.0,10.0,0.0,0.0,0.0,0.0,2.0,3.0]"]


def test_squared_distance_and_nearest_centre(spark):
    df = spark.createDataFrame([(1, 3.0, 4.0), (2, 0.5, 0.5), (3, 1.0, 1.0)], "id INT, x DOUBLE, y DOUBLE")
    point = [F.col("x"), F.col("y")]
    got = df.select("id", squared_distance(point, [0.0, 0.0]).alias("d0"), squared_distance(point, [1.0, 1.0]).alias("d1"))
    assert {r.id: (r.d0, r.d1) for r in got.collect()} == {1: (25.0, 13.0), 2: (0.5, 0.5), 3: (2.0, 0.0)}
    assigned = O.assign_nearest(df, point, [[0.0, 0.0], [1.0, 1.0]])
    # The tie of row 2 goes to the lower index.
    assert {r.id: (r.cluster, r.distance) for r in assigned.collect()} == {1: (1, 13.0), 2: (0, 0.5), 3: (1, 0.0)}


@pytest.mark.parametrize(
    "distances, outliers",
    [
        ([0, 0, 0, 0, 0, 6], {5: 2.041241}),
        ([6, 6, 6, 6, 6, 0], {5: -2.041241}),
        ([0, 2, 2, 2, 2, 2, 2, 2, 4], {}),
        ([0, 0, 0, 0, 1000], {}),
        ([3, 3, 3], {}),
        ([5], {}),
    ],
)
def test_global_zscore_threshold(spark, distances, outliers):
    df = spark.createDataFrame([(i, float(d)) for i, d in enumerate(distances)], "id INT, distance DOUBLE").coalesce(1)
    scored = O.score_distances(df)
    kept = {r.id: round(r.zscore, 6) for r in O.keep_outliers(scored, 2.0).collect()}
    assert kept == outliers
    zs = [r.zscore for r in scored.collect()]
    assert all(z is None or z == z for z in zs)


def test_zero_or_missing_deviation_gives_null_z(spark):
    for distances in ([3.0, 3.0, 3.0], [5.0]):
        df = spark.createDataFrame([(i, d) for i, d in enumerate(distances)], "id INT, distance DOUBLE")
        assert all(r.zscore is None for r in O.score_distances(df).collect())


def test_grouped_zscores_use_group_statistics(spark):
    rows = [(1, "a", 0.0), (2, "a", 0.0), (3, "a", 0.0), (4, "a", 0.0), (5, "a", 0.0), (6, "a", 6.0), (7, "b", 100.0)]
    df = spark.createDataFrame(rows, "id INT, g STRING, distance DOUBLE")
    kept = O.keep_outliers(O.grouped_zscores(df, ["g"]), 2.0).collect()
    assert [(r.id, round(r.zscore, 6)) for r in kept] == [(6, 2.041241)]


def test_empty_input_gives_empty_reports(spark, tmp_path):
    from lodestar.plans import projects

    folder = tmp_path / "tables"
    # An export with a header and nothing else.
    spark.createDataFrame(
        [(1, None, 0, "projectid,project_status")], "export_id BIGINT, exported_at TIMESTAMP, line_no INT, line STRING"
    ).write.parquet(str(folder / "project_export_lines.parquet"))
    tables = str(folder)
    assert projects.project_outliers_fixed_centres(spark, tables).count() == 0
    assert projects.detect_project_outliers(spark, tables).count() == 0
    assert projects.distance_stats(spark, tables).first().n == 0
