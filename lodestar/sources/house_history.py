"""The recorded house sales used to train the price model."""

from pyspark.sql import DataFrame, SparkSession

from lodestar.schemas import HOUSE_COLUMNS, HOUSE_HISTORY_SCHEMA


def read_house_table(spark: SparkSession, path: str) -> DataFrame:
    """The sale history stored as a Parquet table (sale_id and the nine house columns)."""
    return spark.read.parquet(path)


def write_history_csv(history: DataFrame, target: str) -> None:
    """Write the nine house columns as headered comma-separated text.

    NULLs become empty cells; the columns keep the order of the training schema.
    """
    (
        history.select(*HOUSE_COLUMNS)
        .write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .csv(target)
    )


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headered sale-history CSV with the fixed nine-column training schema.

    Cells bind by position and the header line is skipped without comparing its
    names; empty or unparsable cells are NULL.
    """
    return (
        spark.read.schema(HOUSE_HISTORY_SCHEMA)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
