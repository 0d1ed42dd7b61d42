"""Batch sinks for outlier reports and quarantine tables."""

from pyspark.sql import DataFrame


def write_report(report: DataFrame, target: str, file_format: str = "parquet") -> None:
    """Write a report to a folder, replacing whatever an earlier run left there.

    Vectors cannot be written to text formats, so reports carry them as text. A
    report is a small filtered share of its input, spread thinly over the input's
    partitions; the rebalance hint lets adaptive execution gather it into files of
    a sensible size instead of one tiny file per input partition.
    """
    report.hint("rebalance").write.mode("overwrite").format(file_format).save(target)


def write_report_to_table(
    report: DataFrame, url: str, table: str, properties: dict[str, str] | None = None
) -> None:
    """Write a report into a relational database table over JDBC, replacing its rows.

    ``truncate`` keeps the table definition and its grants, and only replaces rows,
    when the database supports it.
    """
    (
        report.write.mode("overwrite")
        .option("truncate", "true")
        .jdbc(url=url, table=table, properties=dict(properties or {}))
    )


def write_table(df: DataFrame, target: str) -> None:
    """Write a table as a Parquet folder, replacing an earlier version."""
    df.write.mode("overwrite").parquet(target)


def write_quarantine(rejected: DataFrame, target: str) -> None:
    """Write set-aside rows (with the reason they were rejected) as a Parquet folder.

    Rejected rows are few and scattered, so they are rebalanced into a few files.
    """
    rejected.hint("rebalance").write.mode("overwrite").parquet(target)
