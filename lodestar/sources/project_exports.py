"""Project-tracker CSV exports.

An export is a CSV file with a header line and one project per line. Exports are
held as a table of lines (export_id, exported_at, line_no, line) so that each
parsed row keeps its file and line; ``parse_export_lines`` turns that table into
typed project rows. ``read_project_csv`` reads export files directly.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.functions.numbers import parse_decimal, parse_integer, unquote
from lodestar.functions.plan import parse_once
from lodestar.schemas import PROJECT_COLUMNS, PROJECT_SCHEMA, PROJECT_TYPES


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """The table of raw export lines stored at ``path`` (Parquet)."""
    return spark.read.parquet(path)


def _typed_cell(cell, data_type: T.DataType):
    if isinstance(data_type, T.LongType):
        return parse_integer(cell, "bigint")
    if isinstance(data_type, T.IntegerType):
        return parse_integer(cell, "int")
    return parse_decimal(cell)


def is_data_line() -> Column:
    """True for the lines that hold a project: not a header (line 0) and not empty."""
    return (F.col("line_no") > 0) & (F.col("line") != "")


def parse_export_lines(lines: DataFrame, keep: tuple[str, ...] = (), data_only: bool = True) -> DataFrame:
    """Parse export lines into project rows with the fixed ten-column schema.

    Line 0 of each export is its header and is skipped whatever its names; empty
    lines are skipped too. Cells are split on commas and bind to columns by
    position: missing cells are NULL and extra cells are ignored. A cell wholly in
    double quotes stands for the text inside. Integer columns accept only an
    optional minus sign and digits; double columns accept decimal or scientific
    notation; any other cell (empty, n/a, NULL, -, 365.0 in an integer column) is
    NULL. Values are never rescaled. Repeated lines give repeated rows.

    Output: export_id, line_no, the columns named in ``keep`` and the ten project
    columns. With ``data_only=False`` header and empty lines are kept too (their
    parsed columns mean nothing), for summaries over all lines.
    """
    data = lines.where(is_data_line()) if data_only else lines
    # Staged projections: each intermediate (the split line, each cell, each
    # unquoted cell) is computed once per line and then reused.
    keys = [F.col("export_id").cast("bigint").alias("export_id"), F.col("line_no").cast("int").alias("line_no")]
    carried = ["export_id", "line_no", *keep]
    split = data.select(*keys, *keep, F.split(F.col("line"), ",", -1).alias("_cells"))
    count = len(PROJECT_COLUMNS)
    raw = split.select(
        *carried, *[F.try_element_at(F.col("_cells"), F.lit(i + 1)).alias(f"_r{i}") for i in range(count)]
    )
    text = raw.select(*carried, *[unquote(F.col(f"_r{i}")).alias(f"_c{i}") for i in range(count)])
    parsed = [_typed_cell(F.col(f"_c{i}"), PROJECT_TYPES[name]).alias(name) for i, name in enumerate(PROJECT_COLUMNS)]
    return parse_once(text.select(*carried, *parsed))


def read_project_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headered project CSV files with the fixed schema, binding cells by position.

    The header line of every file is skipped and its names are not compared with the
    schema; cells that do not parse as their column's type become NULL.
    """
    return (
        spark.read.schema(PROJECT_SCHEMA)
        .option("header", True)
        .option("sep", ",")
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .csv(path)
    )


def subscribe_exports(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Stream the raw lines of headered CSV exports from a folder, header lines left out.

    Columns: export_id (the number at the end of the file's name), file, block (where in the
    file the line's block begins) and line. Only files ending in a number and .csv are taken.
    """
    # No character separates cells here, so that each line stays whole.
    reader = spark.readStream.schema("line string").option("header", True).option("sep", "\x01").option("quote", "")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    lines = reader.option("pathGlobFilter", "*[0-9].csv").csv(folder)
    file = F.col("_metadata.file_path")
    return lines.select(
        F.regexp_extract(file, r"([0-9]+)\.csv$", 1).cast("bigint").alias("export_id"),
        file.alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        "line",
    )
