import pytest
from paddock.sources.exports import read_export, with_row_ordinal, write_export
from support import rows_of


def test_row_ordinal_is_consecutive(spark):
    df = spark.range(0, 1000, 1, 7).withColumnRenamed("id", "v")
    numbered, total = with_row_ordinal(df)
    got = rows_of(numbered)
    assert total == 1000
    assert sorted(r[0] for r in got) == list(range(1000))
    assert all(r[0] == r[1] for r in got)


def test_export_round_trip_keeps_odd_text(spark, tmp_path):
    # Made-up values: marker, spaces, quotes, commas, line breaks, decomposed Unicode.
    rows = [(1, "\\N"), (2, " lead and trail "), (3, 'a "quoted", comma'), (4, "two\nlines"), (5, "Béta"), (6, None)]
    df = spark.createDataFrame(rows, "id bigint, s string")
    write_export(df, str(tmp_path / "x_ok"))
    lines = open(next((tmp_path / "x_ok").glob("*.csv")), encoding="utf-8").read().splitlines()
    assert lines[0] == '"",id,s'
    back = read_export(spark, str(tmp_path / "x_ok"))
    assert back.columns == ["id", "s"]
    assert sorted(rows_of(back), key=lambda r: int(r[0])) == [(str(i), s) for i, s in rows]


def _brute_infer(values):
    import re

    present = [v for v in values if v not in (None, "")]
    if not present:
        return "string"
    if all(re.fullmatch(r"[+-]?[0-9]+", v) for v in present):
        return "bigint"
    if all(re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", v) for v in present):
        return "double"
    return "string"


def test_infer_odd_values(spark, tmp_path):
    # Made-up text columns covering each inference branch.
    df = spark.createDataFrame(
        [("1", "1.5", "1E-4", " 2", "NaN", None, "2024-01-01"), ("-3", "2", "3", "4", "1", None, "x")],
        "a string, b string, c string, d string, e string, f string, g string",
    )
    write_export(df, str(tmp_path / "odd"), ordinal=False)
    from paddock.sources.exports import infer_types

    got = {r[0]: r[2] for r in rows_of(infer_types(read_export(spark, str(tmp_path / "odd"), indexed=False)))}
    assert got == {"a": "bigint", "b": "double", "c": "double", "d": "string", "e": "string", "f": "string", "g": "string"}


def test_read_csv_by_name_and_inferred(spark, tmp_path):
    from pyspark.sql import types as T

    from paddock.sources.exports import read_csv, write_csv

    df = spark.createDataFrame([(3, "c", 1.5), (1, "a", None), (2, "b", 2.0)], "id bigint, s string, x double")
    rows = write_csv(df, str(tmp_path / "x"), index_by=["id"])
    assert rows == 3
    back = read_export(spark, str(tmp_path / "x"), indexed=False)
    assert sorted(rows_of(back.select(back.columns[0], "id"))) == [("0", "1"), ("1", "2"), ("2", "3")]
    schema = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("id", T.LongType())])
    by_name = sorted(rows_of(read_csv(spark, str(tmp_path / "x"), schema, indexed=True)), key=lambda r: r[1])
    assert by_name == [(None, 1), (2.0, 2), (1.5, 3)]
    typed = read_csv(spark, str(tmp_path / "x"), indexed=True)
    assert [f.dataType.simpleString() for f in typed.schema.fields] == ["bigint", "string", "double"]
