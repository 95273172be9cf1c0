import json

from paddock.plans import analytics, publish
from paddock.sources.raw import RaceData
from support import rows_of


def test_records_round_trip(spark, sf01, tmp_path):
    t = RaceData(spark, sf01)
    report = {r[0]: r for r in rows_of(publish.publish_query_records(t, str(tmp_path)))}
    assert len(report) == 13
    for name, ask in publish.PUBLISHED:
        expected = ask(t)
        assert report[name][2] == expected.count()
        lines = []
        for f in sorted((tmp_path / name).glob("part-*.json")):
            lines += [json.loads(line) for line in open(f, encoding="utf-8")]
        assert len(lines) == report[name][2]
        if lines:
            assert list(lines[0]) == expected.columns


def test_records_keep_order_and_nulls(spark, sf01, tmp_path):
    t = RaceData(spark, sf01)
    publish.write_records(analytics.results_by_year_rank(t), str(tmp_path / "r"))
    lines = []
    for f in sorted((tmp_path / "r").glob("part-*.json")):
        lines += [json.loads(line) for line in open(f, encoding="utf-8")]
    dates = [r["date"] for r in lines]
    assert dates == sorted(dates, key=lambda d: (d is not None, d or ""))
    assert all(set(r) == {"date", "country", "name", "forename", "surname", "rank"} for r in lines)


def test_jdbc_key_bounds(spark):
    from paddock.sources.jdbc import key_bounds

    df = spark.createDataFrame([(5,), (None,), (17,), (2,)], "id bigint")
    assert key_bounds(df, "id") == (2, 17)
    assert key_bounds(df.filter("id IS NULL"), "id") is None


def test_command_line_parameters():
    import pytest

    from paddock.__main__ import parse_params, plan_for
    from paddock.plans import analytics

    assert parse_params(["year=2023", "rank=-1", "name=Vantor Works"]) == {
        "year": 2023,
        "rank": -1,
        "name": "Vantor Works",
    }
    with pytest.raises(ValueError):
        parse_params(["year"])
    assert plan_for("driver_points") is analytics.driver_points
    assert plan_for("no_such_job") is None


def test_records_with_parameters(spark, sf01, tmp_path):
    import pytest

    t = RaceData(spark, sf01)
    asked = {"results_by_year_rank": {"year": 2023, "rank": 2}}
    report = {r[0]: r for r in rows_of(publish.publish_query_records(t, str(tmp_path / "p"), params=asked))}
    assert report["results_by_year_rank"][2] == analytics.results_by_year_rank(t, 2023, 2).count()
    assert report["driver_points"][2] == analytics.driver_points(t).count()
    with pytest.raises(ValueError):
        publish.publish_query_records(t, str(tmp_path / "q"), params={"no_such_question": {}})
