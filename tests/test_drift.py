"""Drift of fields between exports against exact distributions."""

import numpy as np
import pytest

from lodestar.operators.drift import drift_from_earlier, field_sketches
from lodestar.plans import projects
from lodestar.schemas import PROJECT_FEATURES


def exact_gap(own: np.ndarray, earlier: np.ndarray) -> float | None:
    if not len(own) or not len(earlier):
        return None
    at = np.concatenate([own, earlier])
    shares = [np.searchsorted(np.sort(side), at, side="right") / len(side) for side in (own, earlier)]
    return float(np.abs(shares[0] - shares[1]).max())


def check(rows, found, batch: str, fields) -> None:
    """``rows`` as a pandas frame, ``found`` as collected rows."""
    wanted = {}
    for number in sorted(rows[batch].unique()):
        for field in fields:
            own, earlier = (rows[mask][field].dropna().to_numpy(float) for mask in (rows[batch] == number, rows[batch] < number))
            wanted[number, field] = (len(own), exact_gap(own, earlier))
    assert {(r[batch], r["field"]) for r in found} == wanted.keys() and len(found) == len(wanted)
    for r in found:
        filled, gap = wanted[r[batch], r["field"]]
        assert r["filled"] == filled and (r["gap"] is None) == (gap is None)
        assert gap is None or r["gap"] == pytest.approx(gap, abs=0.01)


def test_drift_of_changed_fields(spark):
    """Made-up batches: one value only, a changed unit, nulls, and more values than a sketch holds."""
    frame = spark.range(60_000).selectExpr(
        "id % 4 AS batch", "IF(id % 4 = 2, 1000, 1) * sqrt(id) AS unit", "id % 3 AS code", "IF(id % 4 = 1, NULL, CAST(id AS DOUBLE)) AS gone", "5.0D AS same"
    )
    fields = ["unit", "code", "gone", "same"]
    found = drift_from_earlier(field_sketches(frame, "batch", fields), "batch").collect()
    check(frame.toPandas(), found, "batch", fields)
    assert drift_from_earlier(field_sketches(frame.limit(0), "batch", fields), "batch").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_drift_of_exports(spark, data_root, scale):
    rows = projects.read_project_exports(spark, f"{data_root}/{scale}").toPandas()
    check(rows, projects.export_field_drift(spark, f"{data_root}/{scale}").collect(), "export_id", PROJECT_FEATURES)
