"""Replay past months to see what training the price model again each month would have gained."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.operators.houses import latest_sales, merge_sales, normalize_houses, usable_houses
from lodestar.operators.pricing import fit_price_model, predict_prices
from lodestar.schemas import HOUSE_COLUMNS, HOUSE_LABEL
from lodestar.workspace import materialize


def recorded_month(recorded_at: Column) -> Column:
    """First day of the month in which a row was recorded, in UTC whatever the session's time zone."""
    return F.trunc(F.to_date(F.to_utc_timestamp(recorded_at, F.current_timezone())), "month")


def first_recorded(history: DataFrame, recorded: DataFrame) -> DataFrame:
    """New sales, one row each: the first complete row recorded of a sale that the history doesn't have."""
    usable = usable_houses(normalize_houses(recorded)).where("sale_id IS NOT NULL AND recorded_at IS NOT NULL")
    first = usable.groupBy("sale_id").agg(F.min(F.struct("recorded_at", *HOUSE_COLUMNS)).alias("first")).select("sale_id", "first.*")
    return first.join(history.select("sale_id").distinct(), "sale_id", "left_anti").withColumn("month", recorded_month(F.col("recorded_at")))


def backtest_refits(history: DataFrame, recorded: DataFrame) -> DataFrame:
    """One row per ``month`` with new sales: ``train_sales``, ``test_sales``, ``rmse_old`` and ``rmse_new``.

    Both inputs hold raw sales with their sale_id, and ``recorded`` has recorded_at too. The old model
    knows the history alone, the new one all that was recorded before the month. Each month's
    rows are merged into the stored sales of the month before, so none is merged twice.
    """
    spark = history.sparkSession
    tests = materialize(first_recorded(history, recorded), "new-sales")
    original = normalize_houses(history).withColumn("recorded_at", F.lit(None).cast("timestamp"))
    known = materialize(latest_sales(original), "known-sales")
    rows, merged_until = [], None
    # A few rows a year, however many sales there are.
    months = [r["month"] for r in tests.select("month").distinct().orderBy("month").collect()]
    old = fit_price_model(known) if months else None
    for month in months:
        at = recorded_month(F.col("recorded_at"))
        portion = recorded.where(at < F.lit(month))
        if merged_until:
            portion = portion.where(at >= F.lit(merged_until))
        known, merged_until = materialize(merge_sales(known, portion), "known-sales"), month
        new = fit_price_model(known)
        scored = predict_prices(predict_prices(tests.where(F.col("month") == F.lit(month)), old).withColumnRenamed("prediction", "old"), new)
        errors = [F.sqrt(F.avg(F.pow(F.col(p) - F.col(HOUSE_LABEL), 2))) for p in ("old", "prediction")]
        rows.append((month, known.count(), *scored.agg(F.count("*"), *errors).first()))
    return spark.createDataFrame(rows, "month DATE, train_sales BIGINT, test_sales BIGINT, rmse_old DOUBLE, rmse_new DOUBLE")
