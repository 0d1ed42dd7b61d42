"""The replay of monthly refits: which sales count in which month, and that a moved market shows."""

import datetime as dt
import random

from lodestar.operators.backtest import backtest_refits
from lodestar.schemas import HOUSE_COLUMNS

SALE = f"sale_id bigint, {', '.join(f'`{c}` double' for c in HOUSE_COLUMNS)}"


def test_refits_follow_a_market_that_has_moved(spark):
    # Made-up sales: prices double in April, which a model trained in May knows.
    random_ = random.Random(8)

    def sale(i, factor):
        features = [float(random_.randint(1, 9)) for _ in range(8)]
        return (i, *features, factor * (1000 + 100 * features[0]))

    def at(month, day=2):
        return dt.datetime(2026, month, day, tzinfo=dt.timezone.utc)

    history = spark.createDataFrame([sale(i, 1) for i in range(300)] * 2, SALE)
    april = [(*sale(1000 + i, 2), at(4)) for i in range(900)]
    may = [(*sale(5000 + i, 2), at(5)) for i in range(50)]
    incomplete = (*may[0][:9], None, at(4))
    odd = [incomplete, (*may[1][:-1], at(6)), (*sale(3, 2), at(5)), (None, *may[2][1:]), (*sale(9000, 2), None), may[4]]
    found = backtest_refits(history, spark.createDataFrame(april + may + odd, f"{SALE}, recorded_at timestamp")).collect()
    assert [(r.month, r.train_sales, r.test_sales) for r in found] == [(dt.date(2026, 4, 1), 300, 900), (dt.date(2026, 5, 1), 1200, 50)]
    assert found[0].rmse_old == found[0].rmse_new or abs(found[0].rmse_old / found[0].rmse_new - 1) < 0.05
    assert found[1].rmse_new < 0.8 * found[1].rmse_old
    assert backtest_refits(history, spark.createDataFrame([], f"{SALE}, recorded_at timestamp")).count() == 0
