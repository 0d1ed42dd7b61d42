"""Versions of the current projects: each equals the projects known by its day."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lodestar.operators.projects import current_projects
from lodestar.plans import projects
from lodestar.schemas import PROJECT_FEATURES
from lodestar.sinks import project_versions as V
from lodestar.sources.project_exports import parse_export_lines


@pytest.fixture(scope="module")
def exports(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/odd/project_export_lines.parquet")
    parsed = parse_export_lines(lines, keep=("exported_at",)).withColumn("day", F.to_date("exported_at")).persist()
    return parsed, sorted(r[0] for r in lines.select(F.to_date("exported_at")).distinct().collect())


def test_daily_runs_give_the_same_versions_as_one(spark, exports, tmp_path, same_rows):
    parsed, days = exports
    together, daily = str(tmp_path / "together"), str(tmp_path / "daily")
    V.publish_days(parsed, days, together)
    for day in days[:4]:
        V.publish_days(parsed.where(F.col("day") == F.lit(day)), [day], daily)
    for day in (days[0], days[3]):
        wanted = current_projects(parsed.where(F.col("day") <= F.lit(day))).collect()
        same_rows(V.read_version(spark, together, day).collect(), wanted)
        same_rows(V.read_version(spark, daily, day).collect(), wanted)
    with pytest.raises(LookupError):
        V.read_version(spark, daily, days[4])


def test_unfinished_and_dropped_versions_are_not_read(spark, exports, tmp_path, monkeypatch, same_rows):
    parsed, days = exports
    folder = str(tmp_path / "versions")
    V.publish_days(parsed.where(F.col("day") <= F.lit(days[1])), days[:2], folder)
    before = V.read_version(spark, folder, days[1]).collect()

    def fail(*args):
        raise OSError("made-up failure before the manifest is written")

    with monkeypatch.context() as broken:
        broken.setattr(V, "_append", fail)
        with pytest.raises(OSError):
            V.publish_days(parsed.where(F.col("day") == F.lit(days[2])), [days[2]], folder)
    with pytest.raises(LookupError):
        V.read_version(spark, folder, days[2])
    V.drop_versions_before(spark, folder, days[1])
    with pytest.raises(LookupError):
        V.read_version(spark, folder, days[0])
    same_rows(V.read_version(spark, folder, days[1]).collect(), before)
    assert [r.day for r in V.describe_versions(spark, folder).collect()] == [days[1]]


def test_description_matches_plain_counting(spark, data_root, exports):
    parsed, days = exports
    rows = parsed.dropna(subset=["projectid", *PROJECT_FEATURES]).toPandas().sort_values(["export_id", "line_no"])
    wanted, known = [], {}
    for day in days:
        now = {r["projectid"]: tuple(r[c] for c in PROJECT_FEATURES) for r in rows[rows["day"] <= day].to_dict("records")}
        labor = sum(values[PROJECT_FEATURES.index("labor_actual")] for values in now.values()) if now else None
        wanted.append((day, len(now), len(now.keys() - known.keys()), sum(now[k] != known[k] for k in known), labor))
        known = now
    found = projects.publish_project_versions(spark, f"{data_root}/odd").orderBy("day").collect()
    assert [tuple(r)[:4] for r in found] == [w[:4] for w in wanted]
    assert [r.labor_actual for r in found] == pytest.approx([w[4] for w in wanted])
    assert isinstance(found[0].day, dt.date)
