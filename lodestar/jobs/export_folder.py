"""Streaming job: follow a folder of project exports, keep the current projects, report the outliers.

Each export is a headered CSV file whose name ends in its number, such as ``10012.csv``.
Every file is taken once, across restarts. The projects of each micro-batch are merged into the
current-projects table; an older export that arrives late never replaces a newer
snapshot. Lines without a complete project go to the folder ``rejected``, with their file and the first
field at fault.

Run with spark-submit::

    spark-submit --py-files lodestar.zip lodestar/jobs/export_folder.py \\
        --exports /data/exports --output /data/projects
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodestar.functions.validation import first_null_field
from lodestar.operators.outliers import detect_outliers
from lodestar.operators.projects import complete_rows, is_complete, merge_snapshots
from lodestar.schemas import PROJECT_COLUMNS, PROJECT_FEATURES, PROJECT_ID
from lodestar.sinks.reports import write_quarantine, write_report, write_table
from lodestar.sources.project_exports import parse_export_lines, subscribe_exports
from lodestar.streaming.runner import await_query

# The fit reads the projects in a fixed layout, so that equal tables give equal centres.
LAYOUT_PARTITIONS = 8


class MergeExports:
    """foreachBatch writer that merges a micro-batch of export lines into the current projects.

    Each batch writes its own version of the table, from that of the batch before it, and
    replaces it if the batch is run again after a failure.
    """

    def __init__(self, output: str):
        self.output = output

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Within a block of a file, tasks number the lines in their order.
        lines = batch.select("*", F.lit(1).alias("line_no"), F.struct("block", F.monotonically_increasing_id()).alias("place"))
        parsed = parse_export_lines(lines, keep=("file", "line", "place")).persist()
        try:
            rejected = parsed.where(~is_complete()).select("file", "line", first_null_field(PROJECT_COLUMNS).alias("field"))
            write_quarantine(rejected, f"{self.output}/rejected/batch_id={batch_id}")
            # The last line of the newest export; so a project has one row here and one in the table.
            last = F.max_by(F.struct("export_id", *PROJECT_FEATURES), F.struct("export_id", "place")).alias("last")
            merged = complete_rows(parsed).groupBy(PROJECT_ID).agg(last)
            merged = merged.select(F.lit(0).alias("line_no"), PROJECT_ID, "last.*")
            if batch_id > 0:
                current = batch.sparkSession.read.parquet(current_path(self.output, batch_id - 1))
                merged = merge_snapshots(current, merged, version=F.col("export_id"))
            write_table(merged, current_path(self.output, batch_id))
        finally:
            parsed.unpersist()


def current_path(output: str, batch_id: int) -> str:
    """Where the current projects after a micro-batch are."""
    return f"{output}/current/batch_id={batch_id}"


def follow(
    spark: SparkSession, exports: str, output: str, trigger: str | None = None, max_files: int | None = None
) -> StreamingQuery:
    """Start merging the exports of a folder; without a ``trigger`` it stops after those that are there."""
    writer = subscribe_exports(spark, exports, max_files).writeStream.option("checkpointLocation", f"{output}/checkpoint")
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    return writer.foreachBatch(MergeExports(output)).start()


def current_projects(spark: SparkSession, output: str) -> DataFrame:
    """The latest version of the current-projects table."""
    versions = spark.read.parquet(f"{output}/current")
    newest = versions.agg(F.max("batch_id")).first()[0]
    return spark.read.parquet(current_path(output, newest)).select(*PROJECT_COLUMNS)


def report_outliers(spark: SparkSession, output: str) -> DataFrame:
    """Write the k-means outlier report of the current projects and read it back."""
    current = current_projects(spark, output)
    found = detect_outliers(current, PROJECT_ID, PROJECT_FEATURES, layout_partitions=LAYOUT_PARTITIONS)
    write_report(found, f"{output}/report")
    return spark.read.parquet(f"{output}/report")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--exports", required=True, help="folder of headered CSV files, named by export number")
    parser.add_argument("--output", required=True, help="folder for current projects, rejected lines, report and checkpoint")
    parser.add_argument("--max-files", type=int, help="files that one micro-batch takes at most")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("project-exports").getOrCreate()
    await_query(follow(spark, args.exports, args.output, max_files=args.max_files))
    report_outliers(spark, args.output).show(20, truncate=False)


if __name__ == "__main__":
    main()
