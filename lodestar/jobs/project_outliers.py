"""End-to-end batch job: raw project exports in, outlier report out.

Steps: parse the export lines by position with the fixed ten-column schema,
skipping each export's header; set aside lines without a complete project in a
quarantine folder, with the first field at fault; keep the latest snapshot of
every project; fit k-means on the unscaled features; score each project's squared
distance to its nearest fitted centre against the global mean and sample standard
deviation; write the projects with |z| beyond the threshold.

Run with spark-submit, shipping the package::

    spark-submit --py-files lodestar.zip lodestar/jobs/project_outliers.py \
        --input exports.parquet --output report/ --quarantine rejected/ \
        --k 6 --seed 1 --threshold 2.0
"""

import argparse


from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from lodestar.operators import outliers as O
from lodestar.operators.projects import current_projects, rejected_rows
from lodestar.schemas import PROJECT_FEATURES, PROJECT_ID
from lodestar.sinks.reports import write_quarantine, write_report
from lodestar.sources.project_exports import parse_export_lines, read_export_lines, read_project_csv
from lodestar.workspace import materialize


def project_outlier_report(current: DataFrame, k: int = 6, seed: int = 1, threshold: float = 2.0) -> DataFrame:
    """Outlier report of current projects against k-means centres fitted on them.

    ``current`` should be materialized: it feeds the fit, the statistics pass and
    the report pass.
    """
    return O.detect_outliers(current, PROJECT_ID, PROJECT_FEATURES, k=k, seed=seed, threshold=threshold)


def parsed_projects(spark: SparkSession, path: str) -> DataFrame:
    """Project rows from a table of export lines, or from headered CSV files (a path ending in .csv).

    The rows of CSV files count as one export, in the order in which they are read.
    """
    if not path.rstrip("/").endswith(".csv"):
        return parse_export_lines(read_export_lines(spark, path))
    order = F.monotonically_increasing_id().alias("line_no")
    return read_project_csv(spark, path).select(F.lit(0).cast("bigint").alias("export_id"), order, "*")


def run(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str | None = None,
    k: int = 6,
    seed: int = 1,
    threshold: float = 2.0,
) -> DataFrame:
    """Run the job and return the written report, read back from ``output_path``."""
    parsed = parsed_projects(spark, input_path)
    if quarantine_path:
        # Both the quarantine and the current projects read the parsed rows.
        parsed = materialize(parsed, "parsed-projects")
        write_quarantine(rejected_rows(parsed), quarantine_path)
    current = materialize(current_projects(parsed), "current-projects")
    report = project_outlier_report(current, k=k, seed=seed, threshold=threshold)
    write_report(report, output_path)
    return spark.read.parquet(output_path)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="table of export lines (Parquet), or project CSV files (.csv)")
    parser.add_argument("--output", required=True, help="folder for the outlier report")
    parser.add_argument("--quarantine", help="folder for rejected lines")
    parser.add_argument("--k", type=int, default=6)
    parser.add_argument("--seed", type=int, default=1)
    parser.add_argument("--threshold", type=float, default=2.0)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("project-outliers").getOrCreate()
    report = run(spark, args.input, args.output, args.quarantine, args.k, args.seed, args.threshold)
    print(f"{report.count()} outliers written to {args.output}")


if __name__ == "__main__":
    main()
