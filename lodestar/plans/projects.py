"""Project outlier queries over the table of raw export lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodestar.functions.stats import beyond_threshold
from lodestar.functions.vectors import vector_text
from lodestar.jobs import project_centres
from lodestar.operators import outliers as O
from lodestar.operators.clustering import fit_kmeans, fit_kmeans_counts
from lodestar.operators.density import outlier_factors
from lodestar.operators.drift import drift_from_earlier, field_sketches
from lodestar.operators.outlier_history import report_changes
from lodestar.operators.projects import (
    complete_rows,
    current_projects as latest_projects,
    feature_coordinates,
    is_complete,
    latest_snapshots,
    project_features as assemble_features,
    rejected_rows,
)
from lodestar.schemas import PROJECT_COLUMNS, PROJECT_FEATURES, PROJECT_ID
from lodestar.sinks.project_versions import describe_versions, publish_days
from lodestar.sinks.reports import write_quarantine, write_report, write_table
from lodestar.sources.project_exports import is_data_line, parse_export_lines, read_export_lines
from lodestar.streaming.cluster_centres import latest_centres
from lodestar.streaming.runner import await_query
from lodestar.workspace import materialize, new_work_folder, table_path

CENTRE_COUNT = 6
EXPORT_FILES = 6
THRESHOLD = 2.0


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_export_lines(spark, table_path(tables_dir, "project_export_lines"))


def read_project_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line of every export, parsed by position into the ten project columns."""
    return parse_export_lines(_lines(spark, tables_dir))


def reject_project_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed lines that do not yield a complete project, with the first NULL field.

    The rows are written to a quarantine table under the shared folder and read back.
    """
    target = new_work_folder(spark, "rejected-project-lines")
    write_quarantine(rejected_rows(read_project_exports(spark, tables_dir)), target)
    return spark.read.parquet(target)


def current_project_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-projects table: every export merged in, one row per projectid.

    The table keeps each row's version (export_id, line_no), so later exports can
    be merged into it with ``merge_snapshots``. It is written under the shared
    folder and read back, so the queries built on it read it instead of
    re-parsing the exports.
    """
    target = new_work_folder(spark, "current-projects")
    write_table(latest_snapshots(read_project_exports(spark, tables_dir)), target)
    return spark.read.parquet(target)


def current_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest complete snapshot of every project across all exports."""
    return current_project_table(spark, tables_dir).select(*PROJECT_COLUMNS)


def project_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """projectid and its nine unscaled features as an array of doubles."""
    return assemble_features(current_projects(spark, tables_dir))


def feature_vector_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current project's feature vector rendered as report text (dense or sparse)."""
    current = current_projects(spark, tables_dir)
    return current.select(PROJECT_ID, vector_text(feature_coordinates()).alias("features"))


def fit_project_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means centres (k=6, seed 1) of the current projects' unscaled features."""
    current = current_projects(spark, tables_dir)
    centres = fit_kmeans(current.select(*[F.col(c).cast("double") for c in PROJECT_FEATURES]), PROJECT_FEATURES)
    rows = [(j, c) for j, c in enumerate(centres)]
    return spark.createDataFrame(rows, "cluster INT, center ARRAY<DOUBLE>")


def update_project_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six k-means centres of all export rows, kept up to date export by export.

    The exports are laid out as a folder of files, each with whole exports, which a stream takes one by one.
    """
    base = new_work_folder(spark, "project-centres")
    lines = _lines(spark, tables_dir).select("export_id", "line_no", "line")
    lines.repartition(EXPORT_FILES, "export_id").write.parquet(f"{base}/exports")
    arriving = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", "1").parquet(f"{base}/exports")
    await_query(project_centres.follow(arriving, f"{base}/centres", CENTRE_COUNT))
    return latest_centres(spark, f"{base}/centres")


CLUSTER_COUNTS = [2, 4, 6, 8, 10, 12]


def choose_cluster_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means fits of the current projects for several k: centres, total squared distance, smallest cluster.

    The cost always falls with k; the k after which it falls slowly is a good choice. A very
    small cluster is a group of outliers that the outlier report would not show.
    """
    features = materialize(current_projects(spark, tables_dir).select(*[c.alias(n) for c, n in zip(feature_coordinates(), PROJECT_FEATURES)]), "project-features")
    rows = []
    for k, fitted in fit_kmeans_counts(features, PROJECT_FEATURES, CLUSTER_COUNTS).items():
        centres = [list(c) for c in dict.fromkeys(map(tuple, fitted))]
        members = [F.count_if(F.col("cluster") == j) for j in range(len(centres))]
        fit = O.assign_nearest(features, [F.col(c) for c in PROJECT_FEATURES], centres).agg(
            F.coalesce(F.sum("distance"), F.lit(0.0)).alias("cost"), F.array_min(F.array(*members, F.count(F.lit(1)))).alias("smallest")
        )
        found = fit.first()
        rows.append((k, centres, found["cost"], found["smallest"]))
    return spark.createDataFrame(rows, "k INT, centers ARRAY<ARRAY<DOUBLE>>, cost DOUBLE, smallest BIGINT")


def _fixed_assignment(spark: SparkSession, tables_dir: str):
    """Current projects with cluster and distance to the nearest of six fixed centres.

    The centres are the features of the six current projects with the lowest ids.
    Returns the assigned frame, its point columns and the centre coordinates.
    """
    current = current_projects(spark, tables_dir)
    centres = O.lowest_id_centres(assemble_features(current), PROJECT_ID, CENTRE_COUNT)
    point = feature_coordinates()
    return O.assign_nearest(current, point, centres), point, centres


def assign_fixed_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index of the nearest fixed centre of every current project (ties to the lower index)."""
    assigned, _, _ = _fixed_assignment(spark, tables_dir)
    return assigned.select(PROJECT_ID, "cluster")


def squared_distance_to_centre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared Euclidean distance of every current project to its fixed centre."""
    assigned, _, _ = _fixed_assignment(spark, tables_dir)
    return assigned.select(PROJECT_ID, "cluster", "distance")


def distance_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, mean and sample standard deviation of the fixed-centre distances."""
    assigned, _, _ = _fixed_assignment(spark, tables_dir)
    return O.distance_stats(assigned)


def _scored(spark: SparkSession, tables_dir: str):
    assigned, point, centres = _fixed_assignment(spark, tables_dir)
    return O.score_distances(assigned), point, centres


def attach_distance_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every project's distance with the global mean and stddev on each row."""
    scored, _, _ = _scored(spark, tables_dir)
    return scored.select(PROJECT_ID, "distance", "mean", "stddev")


def distance_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-score of every project's fixed-centre distance."""
    scored, _, _ = _scored(spark, tables_dir)
    return scored.select(PROJECT_ID, "distance", "zscore")


def filter_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects whose distance z-score is strictly beyond 2 on either side."""
    scored, _, _ = _scored(spark, tables_dir)
    return O.keep_outliers(scored, THRESHOLD).select(PROJECT_ID, "distance", "zscore")


def project_outliers_fixed_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier report of the current projects against the six fixed centres."""
    scored, point, centres = _scored(spark, tables_dir)
    return O.report(O.keep_outliers(scored, THRESHOLD), PROJECT_ID, point, centres)


def explain_project_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine rows per reported project: each field's value, that of its centre, and its share of the distance."""
    scored, point, centres = _scored(spark, tables_dir)
    centre = F.element_at(O.literal_centres(centres), F.col("cluster") + F.lit(1))
    fields = F.array(
        *[F.struct(F.lit(n).alias("field"), p.alias("value"), centre.getItem(i).alias("center_value")) for i, (n, p) in enumerate(zip(PROJECT_FEATURES, point))]
    )
    gap = F.col("value") - F.col("center_value")
    share = F.when(F.col("distance") > 0, gap * gap / F.col("distance"))
    rows = O.keep_outliers(scored, THRESHOLD).select(PROJECT_ID, "distance", F.inline(fields))
    return rows.select(PROJECT_ID, "field", "value", "center_value", share.alias("share"))


def project_outlier_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which projects entered or left the fixed-centre outlier report with each export."""
    parsed = read_project_exports(spark, tables_dir)
    centres = O.lowest_id_centres(assemble_features(latest_projects(parsed)), PROJECT_ID, CENTRE_COUNT)
    assigned = O.assign_nearest(complete_rows(parsed), feature_coordinates(), centres)
    latest = assigned.groupBy("export_id", PROJECT_ID).agg(F.max_by("distance", "line_no").alias("distance"))
    return report_changes(materialize(latest, "snapshot-distances"), THRESHOLD)


def write_outlier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed-centre report written to a fresh Parquet folder (twice, replacing) and read back.

    The report, a small filtered share of the projects, is cached so that both
    writes reuse one computation.
    """
    report = project_outliers_fixed_centres(spark, tables_dir).cache()
    target = new_work_folder(spark, "outlier-report")
    try:
        write_report(report, target)
        write_report(report, target)
    finally:
        report.unpersist()
    return spark.read.parquet(target)


def outliers_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per status code: current projects, fixed-centre outliers among them, mean distance."""
    scored, _, _ = _scored(spark, tables_dir)
    flag = beyond_threshold(F.col("zscore"), THRESHOLD)
    return scored.groupBy("project_status").agg(
        F.count(F.lit(1)).alias("projects"),
        F.count_if(flag).alias("outliers"),
        F.avg("distance").alias("mean_distance"),
    )


def top_distance_projects(spark: SparkSession, tables_dir: str, count: int = 20) -> DataFrame:
    """The twenty projects farthest from their fixed centre, numbered from 1."""
    assigned, _, _ = _fixed_assignment(spark, tables_dir)
    top = assigned.select(PROJECT_ID, "cluster", "distance").orderBy(
        F.col("distance").desc(), F.col(PROJECT_ID).asc()
    ).limit(count)
    # The window runs over at most ``count`` rows that the top-k already gathered.
    place = F.row_number().over(Window.orderBy(F.col("distance").desc(), F.col(PROJECT_ID).asc()))
    return top.select(place.cast("int").alias("place"), PROJECT_ID, "cluster", "distance")


def cluster_profile_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fixed centre: projects assigned, mean and max distance, global outliers among them."""
    scored, _, _ = _scored(spark, tables_dir)
    flag = beyond_threshold(F.col("zscore"), THRESHOLD)
    return scored.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("projects"),
        F.avg("distance").alias("mean_distance"),
        F.max("distance").alias("max_distance"),
        F.count_if(flag).alias("outliers"),
    )


QUANTILES = [0.5, 0.9, 0.99]


def distance_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of the fixed-centre distance.

    percentile_approx keeps a mergeable sketch per partition; accuracy 10000 bounds
    the rank error by n / 10000, and the values returned are actual distances.
    """
    assigned, _, _ = _fixed_assignment(spark, tables_dir)
    sketch = assigned.agg(F.percentile_approx("distance", QUANTILES, 10000).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("v").alias("distance"))
    return sketch.select(F.inline(pairs)).select(F.col("q").cast("double"), F.col("distance").cast("double"))


def project_outliers_each_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-centre outlier test run separately within each export file.

    Every complete parsed row counts on its own (repeats included); statistics are
    per export_id. The rows' distances are written once as a narrow table, which
    both the per-export statistics and the scoring pass read.
    """
    parsed = read_project_exports(spark, tables_dir)
    centres = O.lowest_id_centres(assemble_features(latest_projects(parsed)), PROJECT_ID, CENTRE_COUNT)
    assigned = O.assign_nearest(complete_rows(parsed), feature_coordinates(), centres)
    distances = materialize(assigned.select("export_id", "line_no", PROJECT_ID, "distance"), "export-distances")
    scored = O.grouped_zscores(distances, ["export_id"])
    return O.keep_outliers(scored, THRESHOLD).select("export_id", "line_no", PROJECT_ID, "distance", "zscore")


def project_outliers_within_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outliers judged against their own fixed-centre cluster's distance statistics.

    The distances are written once as a narrow table, which both the statistics and the scoring pass
    read. Otherwise the join on the cluster would compute all distances many times over, to drop rows without one.
    """
    assigned, _, _ = _fixed_assignment(spark, tables_dir)
    distances = materialize(assigned.select(PROJECT_ID, "cluster", "distance"), "cluster-distances")
    scored = O.grouped_zscores(distances, ["cluster"], few_groups=True)
    return O.keep_outliers(scored, THRESHOLD).select(PROJECT_ID, "cluster", "distance", "zscore")


SWEEP_THRESHOLDS = [1.5, 2.0, 2.5, 3.0]


def zscore_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of fixed-centre outliers at thresholds 1.5, 2.0, 2.5 and 3.0, in one pass."""
    scored, _, _ = _scored(spark, tables_dir)
    counts = scored.agg(
        *[F.count_if(beyond_threshold(F.col("zscore"), t)).alias(f"c{i}") for i, t in enumerate(SWEEP_THRESHOLDS)]
    )
    pairs = F.array(
        *[F.struct(F.lit(t).alias("threshold"), F.col(f"c{i}").alias("outliers")) for i, t in enumerate(SWEEP_THRESHOLDS)]
    )
    return counts.select(F.inline(pairs))


def export_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: lines, parsed, complete and rejected rows, verbatim repeated lines.

    Counts come from one pass over the lines with conditional counts. A repeated
    line is a data line (line_no above 1) equal byte for byte to the line before
    it; line numbers of a file are contiguous, so the previous line is found by an
    equi-join on (export_id, line_no - 1), which spreads even one huge export
    evenly over tasks.
    """
    lines = _lines(spark, tables_dir)
    parsed = parse_export_lines(lines, keep=("exported_at", "line"), data_only=False)
    data = is_data_line()
    counts = parsed.groupBy("export_id").agg(
        F.min("exported_at").alias("exported_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(data).alias("parsed"),
        F.count_if(data & is_complete()).alias("complete"),
    )
    current = lines.where(F.col("line_no") > 1).select("export_id", "line_no", "line")
    previous = lines.select(
        "export_id", (F.col("line_no") + 1).alias("line_no"), F.col("line").alias("previous_line")
    )
    repeats = (
        current.join(previous, ["export_id", "line_no"], "inner")
        .where(F.col("line") == F.col("previous_line"))
        .groupBy("export_id")
        .agg(F.count(F.lit(1)).alias("repeated"))
    )
    summary = counts.join(repeats, "export_id", "left")
    return summary.select(
        F.col("export_id").cast("bigint"),
        "exported_at",
        "lines",
        "parsed",
        "complete",
        (F.col("parsed") - F.col("complete")).alias("rejected"),
        F.coalesce("repeated", F.lit(0)).cast("bigint").alias("repeated"),
    )


def detect_project_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-to-end k-means outlier job (k=6, seed 1, threshold 2), written and read back.

    The report and the quarantine of rejected lines go to a fresh folder under the
    session's shared checkpoint folder.
    """
    from lodestar.jobs.project_outliers import run

    base = new_work_folder(spark, "project-outliers")
    return run(
        spark,
        table_path(tables_dir, "project_export_lines"),
        f"{base}/report",
        f"{base}/quarantine",
        k=CENTRE_COUNT,
        seed=1,
        threshold=THRESHOLD,
    )


# Distances and z-scores computed in SQL with the registered session functions.
DISTANCE_FUNCTIONS_SQL = """
SELECT f.projectid,
       calculateSquareDistance(f.features, a.cluster) AS distance,
       calculateZScore(calculateSquareDistance(f.features, a.cluster),
                       (SELECT mean FROM {distance_stats}),
                       (SELECT stddev FROM {distance_stats})) AS zscore
FROM {project_features} f
JOIN {assign_fixed_centres} a ON f.projectid = a.projectid
"""


def register_distance_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances and z-scores from SQL through calculateSquareDistance and calculateZScore."""
    from lodestar.functions.sql_functions import register_distance_functions as register

    assigned, _, centres = _fixed_assignment(spark, tables_dir)
    register(spark, centres)
    current = assigned.select(PROJECT_ID, *PROJECT_FEATURES)
    # Passed as arguments, the tables take no view names in the session.
    return spark.sql(
        DISTANCE_FUNCTIONS_SQL,
        project_features=assemble_features(current),
        assign_fixed_centres=assigned.select(PROJECT_ID, "cluster"),
        distance_stats=O.distance_stats(assigned),
    )


def project_outliers_by_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects whose local outlier factor, over 20 neighbours, is more than two deviations from the mean.

    Unlike the distance to a k-means centre, it also tells extreme projects that have a cluster to
    themselves. The report is written to a folder and read back.
    """
    features = materialize(project_features(spark, tables_dir), "project-features")
    scored = O.score_distances(features.join(outlier_factors(features), "features").select(PROJECT_ID, "factor"), "factor")
    target = new_work_folder(spark, "density-outliers")
    write_report(O.keep_outliers(scored, THRESHOLD), target)
    return spark.read.parquet(target)


def export_field_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export and feature: the number of values, and how far they are from those of all earlier exports.

    A gap near 1 tells of shifted columns or changed units before they distort the clusters.
    """
    sketches = materialize(field_sketches(read_project_exports(spark, tables_dir), "export_id", PROJECT_FEATURES), "field-sketches")
    return drift_from_earlier(sketches, "export_id")


def publish_project_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A version of the current projects for each UTC day with exports, and what each one changed.

    The versions are published one after the other would be in daily runs, but from a single pass over the exports.
    """
    folder = new_work_folder(spark, "project-versions")
    day = F.to_date(F.to_utc_timestamp("exported_at", F.current_timezone()))
    lines = _lines(spark, tables_dir)
    days = sorted(row[0] for row in lines.select(day).distinct().collect())
    publish_days(parse_export_lines(lines, keep=("exported_at",)).withColumn("day", day), days, folder)
    return describe_versions(spark, folder)
