"""The current projects as a table with a version for each day, of which any can be read again.

A day only stores the projects that its exports bring, in a folder that nothing else refers to
until a row of the manifest names it. That row is written last, as one file, so readers see whole versions
only, and a run that fails leaves the last version in place. A version is the latest snapshot of each
project among its own and all earlier days, so publishing a day reads no earlier one.
"""

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.operators.projects import complete_rows, latest_snapshots, snapshot_version
from lodestar.schemas import PROJECT_COLUMNS, PROJECT_FEATURES, PROJECT_ID, PROJECT_SCHEMA
from lodestar.workspace import new_work_folder

_MANIFEST = "day DATE, data STRING, kept_from DATE, published_at TIMESTAMP"


def _append(spark: SparkSession, folder: str, rows: list[tuple]) -> None:
    now = dt.datetime.now(dt.timezone.utc)
    spark.createDataFrame([(*row, now) for row in rows], _MANIFEST).coalesce(1).write.mode("append").parquet(f"{folder}/manifest")


def _published(spark: SparkSession, folder: str) -> dict[dt.date, str]:
    """The data folder of each published day; a day that was published again has its latest."""
    try:
        rows = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest").where("day IS NOT NULL").orderBy("published_at").collect()
    except AnalysisException:
        # Nothing is published yet.
        return {}
    return {row["day"]: row["data"] for row in rows}


def publish_days(parsed: DataFrame, days: list[dt.date], folder: str) -> None:
    """Publish a version for each of ``days``; ``parsed`` holds their export rows with the column ``day``.

    Days without a complete row get a version too.
    """
    spark = parsed.sparkSession
    target = new_work_folder(spark, "project-changes")
    best = F.max_by(F.struct("export_id", "line_no", *PROJECT_FEATURES), snapshot_version(F.col("export_id"), F.col("line_no")))
    changes = complete_rows(parsed).groupBy("day", PROJECT_ID).agg(best.alias("_row")).select("day", PROJECT_ID, "_row.*")
    changes.repartition("day", F.pmod(F.xxhash64(PROJECT_ID), F.lit(8))).write.partitionBy("day").parquet(target)
    _append(spark, folder, [(day, target, None) for day in days])


def _changes(spark: SparkSession, folder: str, until: dt.date) -> DataFrame:
    """What each day up to ``until`` brought, with its ``day``."""
    entries = {day: data for day, data in _published(spark, folder).items() if day <= until}
    schema = f"export_id BIGINT, line_no INT, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in PROJECT_SCHEMA)}, day DATE"
    found = None
    for data in sorted(set(entries.values())):
        days = [day for day, own in entries.items() if own == data]
        part = spark.read.schema(schema).parquet(data).where(F.col("day").isin(days))
        found = part if found is None else found.unionByName(part)
    return found


def kept_from(spark: SparkSession, folder: str) -> dt.date | None:
    """The first day whose version can still be read, if older ones were dropped."""
    return spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest").agg(F.max("kept_from")).first()[0]


def drop_versions_before(spark: SparkSession, folder: str, day: dt.date) -> None:
    """Take the versions before ``day`` away from readers; what they brought remains part of later versions."""
    _append(spark, folder, [(None, None, day)])


def read_version(spark: SparkSession, folder: str, day: dt.date) -> DataFrame:
    """The projects as they were known at the end of ``day``."""
    first = kept_from(spark, folder)
    if day not in _published(spark, folder) or (first and day < first):
        raise LookupError(f"no version of {day} in {folder}")
    return latest_snapshots(_changes(spark, folder, day)).select(*PROJECT_COLUMNS)


def describe_versions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per version: ``day``, its number of ``projects``, those ``added`` and ``updated`` since the version before, and the sum of ``labor_actual``.

    All versions are described in one pass over what their days brought.
    """
    first = kept_from(spark, folder)
    published = sorted(_published(spark, folder))
    days = spark.createDataFrame([(day,) for day in published], "day DATE")
    known = Window.partitionBy(PROJECT_ID).orderBy("day")
    version = snapshot_version(F.col("export_id"), F.col("line_no"))
    earlier = known.rowsBetween(Window.unboundedPreceding, -1)
    # A day changes a project only with a later snapshot than all days before.
    news = _changes(spark, folder, published[-1]).withColumn("_version", version).withColumn("_best", F.max("_version").over(earlier))
    values = F.struct(*[F.col(c) for c in PROJECT_FEATURES])
    states = news.where("_best IS NULL OR _version > _best").select(
        "day", F.col("labor_actual").alias("labor"), values.alias("_now"), F.lag(values).over(known).alias("_was")
    )
    daily = states.groupBy("day").agg(
        F.count_if(F.col("_was").isNull()).alias("added"),
        F.count_if(F.col("_was").isNotNull() & (F.col("_now") != F.col("_was"))).alias("updated"),
        F.sum(F.col("labor").cast("decimal(38,6)") - F.coalesce(F.col("_was.labor_actual"), F.lit(0.0)).cast("decimal(38,6)")).alias("more_labor"),
    )
    # One row per day.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = days.join(daily, "day", "left").select(
        "day",
        F.sum(F.coalesce("added", F.lit(0))).over(so_far).alias("projects"),
        F.coalesce("added", F.lit(0)).alias("added"),
        F.coalesce("updated", F.lit(0)).alias("updated"),
        F.sum("more_labor").over(so_far).cast("double").alias("labor_actual"),
    )
    return found.where(F.col("day") >= F.lit(first)) if first else found
