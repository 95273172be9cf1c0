"""Comparison helpers shared by the tests."""

import datetime
import decimal
import math

from pyspark.sql import types as T


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{v:.6e}" if not math.isnan(v) else "nan"))
        elif isinstance(v, (int, bool)):
            key.append((1, f"{float(v):+.15e}"))
        elif isinstance(v, (datetime.date, datetime.datetime)):
            key.append((1, v.isoformat()))
        else:
            key.append((1, repr(v)))
    return key


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(float(a)) or math.isnan(float(b)):
            return math.isnan(float(a)) and math.isnan(float(b))
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_rows_equal(actual, expected, ordered=False, rel=1e-9):
    actual = [tuple(_norm(v) for v in r) for r in actual]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: width {len(a)} != {len(e)}"
        for j, (x, y) in enumerate(zip(a, e)):
            assert _close(x, y, rel), f"row {i} col {j}: {a} != {e}"


def assert_matches_sql(df, con, sql, rel=1e-9):
    """The Spark result equals the reference SQL's rows as a multiset."""
    expected = con.execute(sql).fetchall()
    assert_rows_equal(rows_of(df), expected, ordered=False, rel=rel)


def assert_sorted_by(rows, key):
    """Rows are in non-decreasing order of ``key(row)``."""
    keys = [key(r) for r in rows]
    for i in range(1, len(keys)):
        assert keys[i - 1] <= keys[i], f"order broken at {i}: {rows[i-1]} then {rows[i]}"


def schema_of(df):
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def raw_frames(spark, rows_by_table):
    """Small raw tables built from dicts; columns not given are null.

    Every table of the racing schema is present (empty when not given), with
    the raw column types, so any job can run on the result.
    """
    from paddock.schemas import SPARK_TYPES, TABLES
    from paddock.sources.raw import FrameSet

    frames = {}
    for name, spec in TABLES.items():
        schema = T.StructType(
            [T.StructField(c, SPARK_TYPES[t](), True) for c, t in spec.raw]
        )
        rows = [tuple(r.get(c) for c in spec.raw_columns) for r in rows_by_table.get(name, [])]
        frames[name] = spark.createDataFrame(rows, schema)
    return FrameSet(spark, frames)
