"""Batch job: merge newly arrived project exports into the current-projects table.

The current-projects table holds one row per projectid with the version it came
from (export_id, line_no). A run parses the new export lines, keeps their complete
rows, and writes a new version of the table in which each project's latest
complete snapshot wins; incomplete lines go to a quarantine folder. Spark cannot
overwrite a table it is reading, so every run writes a new folder and the caller
moves its pointer (or catalog location) to it.

Run with spark-submit::

    spark-submit --py-files lodestar.zip lodestar/jobs/upsert_projects.py \\
        --current /data/current/v41 --exports /data/exports/2026-05-01.parquet \\
        --output /data/current/v42 --quarantine /data/rejected/2026-05-01
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from lodestar.operators.projects import complete_rows, latest_snapshots, merge_snapshots, rejected_rows
from lodestar.sinks.reports import write_quarantine, write_table
from lodestar.sources.project_exports import parse_export_lines, read_export_lines


def run(
    spark: SparkSession,
    exports_path: str,
    output_path: str,
    current_path: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Merge the exports at ``exports_path`` into the table at ``current_path`` (if any)."""
    parsed = parse_export_lines(read_export_lines(spark, exports_path))
    if quarantine_path:
        write_quarantine(rejected_rows(parsed), quarantine_path)
    if current_path:
        merged = merge_snapshots(spark.read.parquet(current_path), complete_rows(parsed))
    else:
        merged = latest_snapshots(parsed)
    write_table(merged, output_path)
    return spark.read.parquet(output_path)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--exports", required=True, help="table of new export lines (Parquet)")
    parser.add_argument("--output", required=True, help="folder for the new version of the table")
    parser.add_argument("--current", help="current version of the table; omit for the first run")
    parser.add_argument("--quarantine", help="folder for the lines without a complete project")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("upsert-projects").getOrCreate()
    table = run(spark, args.exports, args.output, args.current, args.quarantine)
    print(f"{table.count()} current projects written to {args.output}")


if __name__ == "__main__":
    main()
