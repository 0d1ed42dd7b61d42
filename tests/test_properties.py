"""Property tests: many generated rows per example, checked against plain-Python rules."""

import json
import math
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lodestar.functions.vectors import vector_text
from lodestar.operators import outliers as O
from lodestar.schemas import PROJECT_COLUMNS
from lodestar.sources.project_exports import parse_export_lines

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def java_text(x: float) -> str:
    """Shortest round-trip text in the JVM's style: 100.0, 0.001, 2.5E7, 1.0E-4."""
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign, digits, exp = Decimal(repr(x)).normalize().as_tuple()
    digits = "".join(map(str, digits))
    point = len(digits) + exp  # position of the decimal point relative to the digits
    minus = "-" if sign else ""
    if 1e-3 <= abs(x) < 1e7:
        if point <= 0:
            return f"{minus}0.{'0' * -point}{digits}"
        if point >= len(digits):
            return f"{minus}{digits}{'0' * (point - len(digits))}.0"
        return f"{minus}{digits[:point]}.{digits[point:]}"
    mantissa = digits[0] + "." + (digits[1:] or "0")
    return f"{minus}{mantissa}E{point - 1}"


# Values with few significant digits, as exports and features hold them.
short_doubles = st.builds(
    lambda m, e, zero: 0.0 if zero else float(Decimal(m).scaleb(e)),
    st.integers(-999999, 999999),
    st.integers(-9, 9),
    st.booleans(),
)


@SETTINGS
@given(st.lists(st.lists(short_doubles, min_size=9, max_size=9), min_size=1, max_size=40))
def test_vector_text_matches_rule(spark, vectors):
    df = spark.createDataFrame([(v,) for v in vectors], "v ARRAY<DOUBLE>")
    got = [r[0] for r in df.select(vector_text([F.col("v").getItem(i) for i in range(9)])).collect()]
    for v, text in zip(vectors, got):
        nonzero = [(i, x) for i, x in enumerate(v) if x != 0]
        if 1.5 * (len(nonzero) + 1) < 9:
            expected = "(9,[" + ",".join(str(i) for i, _ in nonzero) + "],[" + ",".join(java_text(x) for _, x in nonzero) + "])"
        else:
            expected = "[" + ",".join(java_text(x) for x in v) + "]"
        assert text == expected


INT_OK = re.compile(r"^-?[0-9]+$")
DEC_OK = re.compile(r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$")

cells = st.one_of(
    st.integers(-10**12, 10**12).map(str),
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(lambda x: f"{x:.4g}"),
    st.sampled_from(["", "n/a", "NULL", "-", "#VALUE!", "365.0", "1e5", "3.985E+05", "+7", " 5", "7 ", '"12"', '"1.5"', '""', '"']),
)


def python_cell(cell, kind):
    if len(cell) >= 2 and cell.startswith('"') and cell.endswith('"'):
        cell = cell[1:-1]
    if kind in ("bigint", "int"):
        if not INT_OK.match(cell):
            return None
        value = int(cell)
        limit = 2**63 if kind == "bigint" else 2**31
        return value if -limit <= value < limit else None
    return float(cell) if DEC_OK.match(cell) else None


KINDS = ["bigint", "int", "double", "int", "double", "double", "double", "double", "int", "int"]


@SETTINGS
@given(st.lists(st.lists(cells, min_size=0, max_size=12), min_size=1, max_size=40))
def test_parsing_matches_rule(spark, lines):
    texts = [",".join(c) for c in lines]
    rows = [(1, None, n + 1, t) for n, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "export_id BIGINT, exported_at TIMESTAMP, line_no INT, line STRING")
    got = {r.line_no: r for r in parse_export_lines(df).collect()}
    for n, text in enumerate(texts, start=1):
        if text == "":
            assert n not in got
            continue
        cellv = text.split(",")
        for i, (name, kind) in enumerate(zip(PROJECT_COLUMNS, KINDS)):
            expected = python_cell(cellv[i], kind) if i < len(cellv) else None
            assert got[n][name] == expected, (text, name)


@SETTINGS
@given(st.lists(st.floats(0, 1e12, allow_nan=False), min_size=3, max_size=60))
def test_zscores_have_zero_sum_and_unit_deviation(spark, distances):
    df = spark.createDataFrame([(i, d) for i, d in enumerate(distances)], "id INT, distance DOUBLE")
    z = [r.zscore for r in O.score_distances(df).collect()]
    mean = sum(distances) / len(distances)
    if all(abs(d - mean) <= 1e-9 * max(1.0, abs(mean)) for d in distances):
        return
    if any(v is None for v in z):
        assert all(v is None for v in z)
        return
    assert abs(sum(z)) <= 1e-6 * len(z)
    sd = math.sqrt(sum(v * v for v in z) / (len(z) - 1))
    assert abs(sd - 1) <= 1e-6


FIELD_VALUES = st.one_of(
    st.integers(-(2**40), 2**40),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.integers(-1000, 1000).map(str),
    st.floats(-1e6, 1e6, allow_nan=False).map(lambda x: f"{x:.3f}"),
    st.sampled_from(["abc", "", "1,5", "NaN", "[1]", True, False, None, [23], {"v": 1}]),
)
HOUSE_NAMES = ["mediumIncome", "houseAge", "numberOfRooms", "numberOfBedrooms", "population",
               "averageOccupation", "latitude", "longitude"]


@st.composite
def listing_payloads(draw):
    # Made-up listing payloads for the test, many of them invalid on purpose.
    body = {}
    for name in HOUSE_NAMES + ["price"]:
        if draw(st.integers(0, 9)) > 0:
            body[name] = draw(FIELD_VALUES)
    text = json.dumps(body)
    return draw(st.sampled_from(["", " ", "\n"])) + text + draw(st.sampled_from(["", " ", " tail"]))


@SETTINGS
@given(st.lists(listing_payloads(), min_size=1, max_size=40))
def test_decoding_matches_plain_python(spark, payloads):
    import datetime as dt

    from lodestar.operators.listings import DECODED_COLUMNS, decode_fields
    from lodestar.schemas import MESSAGE_SCHEMA
    from tests_support_decode import brute_force_decode

    rows = [(b"k", p.encode(), "t", 0, i, dt.datetime(2026, 3, 2), 0) for i, p in enumerate(payloads)]
    got = decode_fields(spark.createDataFrame(rows, MESSAGE_SCHEMA)).orderBy("offset").collect()
    for p, r in zip(payloads, got):
        field, values = brute_force_decode(p.encode())
        assert r.field == field, p
        for k, v in values.items():
            assert r[k] == v, (k, p)
        if field is None:
            assert all(r[c] is not None for c in DECODED_COLUMNS)


@SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(0, 200), st.integers(-200000, 200000)),
        min_size=1,
        max_size=60,
        unique_by=lambda t: (t[0], t[1]),
    ),
    st.integers(1, 16),
)
def test_late_records_match_whole_partition_scan(spark, records, block):
    import datetime as dt

    from lodestar.operators.lateness import late_records

    base = dt.datetime(2026, 3, 2)
    rows = [("t", p, o, base + dt.timedelta(seconds=s)) for p, o, s in records]
    rows = rows + rows[:3]  # copies of some records
    df = spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP")
    got = sorted((r.partition, r.offset, r.delay_seconds) for r in late_records(df, block=block).collect())
    expected = []
    for p, o, s in records:
        earlier = [s2 for p2, o2, s2 in records if p2 == p and o2 < o]
        if earlier and max(earlier) - s > 3600:
            expected.append((p, o, max(earlier) - s))
    assert got == sorted(expected)


@SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(1, 4), st.integers(1, 6), st.integers(1, 5), st.booleans()),
        min_size=1,
        max_size=50,
        unique_by=lambda t: (t[0], t[1]),
    )
)
def test_upsert_in_export_order_equals_one_pass(spark, snapshots):
    from lodestar.operators.projects import current_projects, merge_snapshots

    # Made-up export lines for the test: (export, line, project, complete?).
    rows = [
        (e, n, f"{p},1,0.{e}{n},10,1,1,1,1,1," + ("1" if complete else ""))
        for e, n, p, complete in snapshots
    ]
    lines = spark.createDataFrame(
        [(e, None, n, t) for e, n, t in rows], "export_id BIGINT, exported_at TIMESTAMP, line_no INT, line STRING"
    )
    parsed = parse_export_lines(lines)
    one_pass = sorted(current_projects(parsed).collect())
    table = parsed.limit(0)
    for e in sorted({s[0] for s in snapshots}):
        table = merge_snapshots(table, parsed.where(F.col("export_id") == e))
    stepwise = sorted(table.select(*PROJECT_COLUMNS).collect())
    assert stepwise == one_pass
    expected = {}
    for e, n, p, complete in sorted(snapshots):
        if complete:
            expected[p] = float(f"0.{e}{n}")
    assert {r.projectid: r.percent_complete for r in one_pass} == expected
