"""Current project snapshots, the quarantine of incomplete rows and feature vectors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.validation import all_present, first_null_field
from lodestar.schemas import PROJECT_COLUMNS, PROJECT_FEATURES, PROJECT_ID

# Rows of one export are ordered by line; this packs (export_id, line_no) into one
# number so that "latest snapshot" is a plain max, computed by a hash aggregate with
# map-side partial aggregation (hot project ids are combined before the shuffle).
_LINE_SPAN = 4294967296


def snapshot_version(export_id: Column, line_no: Column) -> Column:
    """Order of snapshots: later export first, then later line within the export."""
    return export_id.cast("decimal(38,0)") * F.lit(_LINE_SPAN) + line_no.cast("decimal(38,0)")


def is_complete(columns: list[str] = PROJECT_COLUMNS) -> Column:
    """True when every project column is non-NULL."""
    return all_present(columns)


def complete_rows(parsed: DataFrame) -> DataFrame:
    """Parsed rows that yield a complete project (all ten columns non-NULL)."""
    return parsed.where(is_complete())


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Quarantine: parsed rows with at least one NULL project column.

    ``field`` names the first NULL column in schema order (projectid first).
    """
    return parsed.where(~is_complete()).select(
        "export_id", "line_no", PROJECT_ID, first_null_field(PROJECT_COLUMNS).alias("field")
    )


def latest_snapshots(rows: DataFrame, complete_only: bool = True, version: Column | None = None) -> DataFrame:
    """One row per projectid: the row with the largest (export_id, line_no).

    Where a project has one row per export, ``version`` may be the export_id alone, which is
    much cheaper to compare.

    Input and output carry export_id, line_no and the ten project columns. With
    ``complete_only`` an incomplete row never counts: it gets no version, which the
    aggregate skips, and projects with no complete row drop out after the
    aggregate. Deciding completeness inside the aggregate keeps the filter from
    being pushed into the parse below it, so each line is parsed once.
    """
    version = snapshot_version(F.col("export_id"), F.col("line_no")) if version is None else version
    if complete_only:
        version = F.when(is_complete(), version)
    staged = rows.select("*", version.alias("_version"))
    latest = [F.max_by(F.col(c), F.col("_version")).alias(c) for c in PROJECT_FEATURES + ["export_id", "line_no"]]
    out = staged.groupBy(PROJECT_ID).agg(*latest, F.max("_version").alias("_latest"))
    if complete_only:
        out = out.where(F.col("_latest").isNotNull() & F.col(PROJECT_ID).isNotNull())
    return out.select("export_id", "line_no", *PROJECT_COLUMNS)


def merge_snapshots(current: DataFrame, updates: DataFrame, version: Column | None = None) -> DataFrame:
    """Upsert a new export into the current-projects table keyed by projectid.

    Both inputs carry export_id, line_no and the ten project columns; a complete
    row of ``updates`` replaces the current row of its project when it is a later
    version, and an incomplete row never replaces a complete one. Merging exports
    one at a time in export_id order, or all at once, gives the same table. ``version`` is
    that of ``latest_snapshots``.
    """
    return latest_snapshots(current.unionByName(updates), version=version)


def current_projects(parsed: DataFrame) -> DataFrame:
    """One current row per project: its latest complete snapshot across all exports."""
    return latest_snapshots(parsed).select(*PROJECT_COLUMNS)


def feature_coordinates(columns: list[str] = PROJECT_FEATURES) -> list[Column]:
    """The feature columns as doubles, unscaled, in schema order."""
    return [F.col(c).cast("double") for c in columns]


def project_features(current: DataFrame) -> DataFrame:
    """projectid and features, the nine non-id columns as an array of doubles."""
    return current.select(PROJECT_ID, F.array(*feature_coordinates()).alias("features"))
