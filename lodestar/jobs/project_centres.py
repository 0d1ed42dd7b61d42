"""Streaming job: keep the centres of the project clusters up to date as exports arrive.

Every complete line of every export counts once, across restarts, and no export is read again.
After each micro-batch the centres are stored for the jobs that score projects.

Run with spark-submit::

    spark-submit --py-files lodestar.zip lodestar/jobs/project_centres.py \\
        --exports /data/exports --output /data/centres
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodestar.operators.projects import complete_rows, feature_coordinates
from lodestar.schemas import PROJECT_FEATURES
from lodestar.sources.project_exports import parse_export_lines, subscribe_exports
from lodestar.streaming.cluster_centres import UpdateCentres, latest_centres
from lodestar.streaming.runner import await_query, write_batches

CENTRES = 6


def follow(lines: DataFrame, output: str, k: int = CENTRES, **options) -> StreamingQuery:
    """Start updating the centres from a stream of ``export_id``, ``line_no`` and ``line``.

    ``options`` are those of ``write_batches``; without any, it stops after the lines that are there.
    """
    points = complete_rows(parse_export_lines(lines)).select(F.array(*feature_coordinates()).alias("point"))
    return write_batches(points, UpdateCentres(output, k, len(PROJECT_FEATURES)), f"{output}/checkpoint", **options)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--exports", required=True, help="folder of headered CSV files, named by export number")
    parser.add_argument("--output", required=True, help="folder for centres, summaries and checkpoint")
    parser.add_argument("--max-files", type=int, help="files that one micro-batch takes at most")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("project-centres").getOrCreate()
    # The source leaves header lines out, so every line is one of data.
    lines = subscribe_exports(spark, args.exports, args.max_files).withColumn("line_no", F.lit(1))
    await_query(follow(lines, args.output))
    latest_centres(spark, args.output).show(truncate=False)


if __name__ == "__main__":
    main()
