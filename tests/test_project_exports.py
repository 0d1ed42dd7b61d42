"""Parsing export lines, the quarantine report and the current-snapshot upsert."""

import datetime as dt

from pyspark.sql import functions as F

from lodestar.operators.projects import current_projects, merge_snapshots, rejected_rows
from lodestar.schemas import PROJECT_COLUMNS
from lodestar.sources.project_exports import parse_export_lines

# Export lines in these tests are made up for the tests; some are malformed on purpose.
WHEN = dt.datetime(2026, 3, 2, 0, 0)
GOOD = "1,0,0.5,10,5,2.5E+06,100,100,2,3"


def lines_frame(spark, rows):
    return spark.createDataFrame(
        [(e, WHEN, n, text) for e, n, text in rows], "export_id BIGINT, exported_at TIMESTAMP, line_no INT, line STRING"
    )


def parse(spark, rows):
    return {(r.export_id, r.line_no): r for r in parse_export_lines(lines_frame(spark, rows)).collect()}


def test_header_and_empty_lines_are_skipped(spark):
    parsed = parse(spark, [(1, 0, "b,a,whatever"), (1, 1, GOOD), (1, 2, ""), (1, 3, GOOD)])
    assert sorted(parsed) == [(1, 1), (1, 3)]


def test_cells_bind_by_position(spark):
    row = parse(spark, [(1, 0, "taskcount,teamcount"), (1, 1, GOOD)])[(1, 1)]
    assert [row[c] for c in PROJECT_COLUMNS] == [1, 0, 0.5, 10, 5.0, 2500000.0, 100.0, 100.0, 2, 3]


def test_bad_short_and_extra_cells(spark):
    parsed = parse(
        spark,
        [
            (1, 1, "2,1,0.3,365.0,7,n/a,#VALUE!,NULL,-,"),
            (1, 2, "3,1"),
            (1, 3, "4,1,45,20,30,1,2,3,4,5,see note"),
            (1, 4, ',"2",0.1,"12",-3.5,3.985E+05,-84874,1e3,1,1'),
            (1, 5, "99999999999,1,1,1,1,1,1,1,1,1"),
        ],
    )
    r1 = parsed[(1, 1)]
    assert r1.projectid == 2 and r1.project_duration_days is None and r1.days_elapsed == 7.0
    assert r1.labor_estimated is None and r1.labor_actual is None and r1.labor_basesum is None
    assert r1.teamcount is None and r1.taskcount is None
    r2 = parsed[(1, 2)]
    assert r2.project_status == 1 and r2.percent_complete is None and r2.taskcount is None
    r3 = parsed[(1, 3)]
    assert r3.percent_complete == 45.0 and r3.taskcount == 5
    r4 = parsed[(1, 4)]
    assert r4.projectid is None and r4.project_status == 2 and r4.project_duration_days == 12
    assert r4.days_elapsed == -3.5 and r4.labor_estimated == 398500.0 and r4.labor_basesum == 1000.0
    assert parsed[(1, 5)].projectid == 99999999999


def test_repeated_lines_give_repeated_rows(spark):
    rows = parse_export_lines(lines_frame(spark, [(1, 1, GOOD), (1, 2, GOOD)])).collect()
    assert len(rows) == 2


def test_rejected_rows_name_first_null_field(spark):
    parsed = parse_export_lines(
        lines_frame(spark, [(1, 1, GOOD), (1, 2, ",x,1,1,1,1,1,1,1,1"), (1, 3, "5,1,1,1,1,1,1,1,1")])
    )
    got = {(r.line_no, r.projectid, r.field) for r in rejected_rows(parsed).collect()}
    assert got == {(2, None, "projectid"), (3, 5, "taskcount")}


def test_latest_complete_snapshot_wins(spark):
    parsed = parse_export_lines(
        lines_frame(
            spark,
            [
                (1, 1, "7,0,0.1,10,1,1,1,1,1,1"),
                (1, 2, "7,0,0.2,10,1,1,1,1,1,1"),
                (2, 1, "7,0,0.3,10,1,1,1,1,1,1"),
                (3, 1, "7,0,,10,1,1,1,1,1,1"),
                (3, 2, "8,0,0.9,10,1,1,1,1,1,"),
            ],
        )
    )
    current = {r.projectid: r for r in current_projects(parsed).collect()}
    assert set(current) == {7}
    assert current[7].percent_complete == 0.3


def test_merging_exports_one_at_a_time_equals_all_at_once(spark):
    rows = [
        (e, n, f"{p},0,{e / 10 + n / 100},10,1,1,1,1,1,1")
        for e in (1, 2, 3)
        for n, p in enumerate([5, 6, 5, 7][: e + 1], start=1)
    ]
    parsed = parse_export_lines(lines_frame(spark, rows))
    all_at_once = current_projects(parsed).collect()
    table = parsed.where("export_id = 1")
    for e in (2, 3):
        table = merge_snapshots(table, parsed.where(f"export_id = {e}"))
    stepwise = table.select(*PROJECT_COLUMNS).collect()
    assert sorted(all_at_once) == sorted(stepwise)


def test_project_csv_files_bind_by_position(spark, tmp_path):
    from lodestar.sources.project_exports import read_project_csv

    text = "\n".join(
        [
            "taskcount,teamcount,whatever",  # header names are never compared
            "1,0,0.5,10,5,2.5E+06,100,100,2,3",
            "2,1,0.5,7.0,x,1,1,1,1,1",
            "3",
            "4,1,0.5,10,5,1,1,1,1,1,extra",
        ]
    )
    (tmp_path / "export.csv").write_text(text + "\n")
    rows = {r.projectid: r for r in read_project_csv(spark, str(tmp_path / "export.csv")).collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert rows[1].labor_estimated == 2500000.0 and rows[1].taskcount == 3
    assert rows[2].project_duration_days is None and rows[2].days_elapsed is None
    assert rows[3].project_status is None
    assert rows[4].taskcount == 1


def test_one_row_per_project_and_export_merges_by_the_export_alone(spark):
    columns = "export_id bigint, line_no int, projectid bigint, project_status int, percent_complete double, project_duration_days int, days_elapsed int, labor_estimated double, labor_actual double, labor_basesum double, teamcount int, taskcount int"

    def rows(export, projects):
        return spark.createDataFrame([(export, 0, p, export, 0.5, 30, 10, 1.0, 2.0, 3.0, 4, 5) for p in projects], columns)

    newer, older = rows(8, [1, 2]), rows(7, [2, 3])
    merged = merge_snapshots(newer, older, version=F.col("export_id"))
    assert "decimal" not in merged._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(merged.collect()) == sorted(merge_snapshots(newer, older).collect())
    assert {r.projectid: r.export_id for r in merged.collect()} == {1: 8, 2: 8, 3: 7}
