"""Sale-history normalisation, validation and feature assembly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.numbers import truncate_to_int
from lodestar.functions.validation import all_present, first_null_field
from lodestar.schemas import HOUSE_COLUMNS, HOUSE_FEATURES, HOUSE_INT_FIELDS, HOUSE_LABEL


def normalize_houses(history: DataFrame) -> DataFrame:
    """Convert sale rows to house record types.

    houseAge, numberOfRooms and numberOfBedrooms are truncated toward zero to 32-bit
    integers (6.98 gives 6, -6.98 gives -6; out of range gives NULL); price becomes
    a double; other columns pass unchanged. Other columns of the input (an id) are
    kept in front.
    """
    extra = [c for c in history.columns if c not in HOUSE_COLUMNS]
    converted = [
        (truncate_to_int(F.col(c).cast("double")) if c in HOUSE_INT_FIELDS else F.col(c).cast("double")).alias(c)
        for c in HOUSE_COLUMNS
    ]
    return history.select(*extra, *converted)


def usable_condition() -> Column:
    """True when all eight features and the label are present."""
    return all_present(HOUSE_COLUMNS)


def rejected_houses(houses: DataFrame, id_col: str = "sale_id") -> DataFrame:
    """Quarantine: normalised rows unfit for training, with the first NULL field.

    A missing label rejects the row; a label is never defaulted.
    """
    return houses.where(~usable_condition()).select(id_col, first_null_field(HOUSE_COLUMNS).alias("field"))


def usable_houses(houses: DataFrame) -> DataFrame:
    """Normalised rows with all eight features and the label, repeats kept."""
    return houses.where(usable_condition())


def feature_array(columns: list[str] = HOUSE_FEATURES) -> Column:
    """The eight features as an array of doubles, in wire order, unscaled."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def house_features(usable: DataFrame, id_col: str = "sale_id") -> DataFrame:
    """One row per distinct sale: sale_id, features (eight doubles) and label (the price).

    Rows with the same sale_id are copies, so any one of them stands for the sale.
    """
    return usable.dropDuplicates([id_col]).select(id_col, feature_array().alias("features"), F.col(HOUSE_LABEL).alias("label"))


def latest_sales(rows: DataFrame) -> DataFrame:
    """One row per sale_id: its complete row with the latest recorded_at.

    ``rows`` holds normalised sales with their recorded_at, which is NULL for the original
    history and so gives way to any recorded row. An incomplete row never counts. Between
    rows recorded at the same moment the larger values win, so the result does not depend on
    the order or the portions in which rows are merged.
    """
    kept = ["recorded_at", *HOUSE_COLUMNS]
    newest = F.max(F.struct(*kept)).alias("newest")
    return usable_houses(rows).groupBy("sale_id").agg(newest).select("sale_id", *[F.col(f"newest.{c}").alias(c) for c in kept])


def merge_sales(current: DataFrame, recorded: DataFrame) -> DataFrame:
    """Merge newly recorded raw sales and corrections into a table made by ``latest_sales``."""
    return latest_sales(current.unionByName(normalize_houses(recorded).select(*current.columns)))
