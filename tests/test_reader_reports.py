"""Subtotals, race pages and title odds on hand-worked rows."""

import itertools

import numpy as np

from paddock.plans import reports
from support import assert_rows_equal, raw_frames, rows_of


def test_subtotals_differ_from_unknown_countries(spark):
    results = [(1, 1, 10, 1, 5.0), (1, 1, 10, 1, 5.0), (2, 1, 11, 1, None), (3, 2, 10, 1, 2.0), (4, 2, 10, 2, 1.0), (5, 99, 10, 1, 50.0)]
    t = raw_frames(spark, {
        "circuits": [dict(circuitId=1, country="Peru"), dict(circuitId=2)],
        "races": [dict(raceId=1, year=2001, circuitId=1), dict(raceId=2, year=2001, circuitId=7)],
        "results": [dict(resultId=i, raceId=r, driverId=d, constructorId=c, points=p) for i, r, d, c, p in results],
    })
    assert_rows_equal(rows_of(reports.points_with_subtotals(t)), [
        ("team", 2001, "Peru", 1, 5.0, 2, 2), ("team", 2001, None, 1, 2.0, 1, 1), ("team", 2001, None, 2, 1.0, 1, 1),
        ("country", 2001, "Peru", None, 5.0, 2, 2), ("country", 2001, None, None, 3.0, 2, 1),
        ("season", 2001, None, None, 8.0, 4, 2), ("total", None, None, None, 8.0, 4, 2),
    ])


def test_race_documents(spark, tmp_path):
    t = raw_frames(spark, {
        "circuits": [dict(circuitId=1, name="Loop", country="Peru")],
        "races": [dict(raceId=1, year=2001, round=2, name="GP", date="2001-02-03", circuitId=1), dict(raceId=2, year=2001, circuitId=9, date="TBC")],
        "drivers": [dict(driverId=10, forename="Ann", surname="Lee")], "constructors": [dict(constructorId=3, name="Works")],
        "status_codes": [dict(statusId=1, status="Finished")],
        "results": 2 * [dict(resultId=8, raceId=1, driverId=10, constructorId=3, grid=4, position="3.0", positionOrder=2, points=1.5, statusId=1)]
        + [dict(resultId=9, raceId=1, driverId=77, constructorId=7, position="\\N", positionOrder=1, statusId=999)],
        "pit_stops": [dict(raceId=1, driverId=10, stop=s) for s in (1, 1, 2)],
    })
    got = {r["raceId"]: r for r in reports.publish_race_documents(t, f"{tmp_path}/races").collect()}
    assert [tuple(e) for e in got[1]["results"]] == [(9, None, None, None, None, None, None, 0), (8, "Ann Lee", "Works", 4, 3, 1.5, "Finished", 2)]
    assert tuple(got[1]["circuit"]) == ("Loop", "Peru") and got[2]["circuit"] is None and got[2]["results"] == [] and got[2]["date"] is None
    lines = [r[0] for r in spark.read.text(f"{tmp_path}/races").collect()]
    assert len(lines) == 2 and any('"circuit":null' in line for line in lines)


def test_title_chances_are_close_to_exact():
    points = np.array([[10.0, 8, 0], [0, 8, 10], [10, 0, 8], [6, 6, 6], [0, 10, 1]])
    got = reports.title_chances(points, 1)
    for raced in range(1, 6):
        exact = np.zeros(3)
        for ending in itertools.product(range(raced), repeat=5 - raced):
            total = points[:raced].sum(0) + points[list(ending)].sum(0)
            exact += (total == total.max()) / (total == total.max()).sum() / raced ** (5 - raced)
        assert np.abs(got[raced - 1] - exact).max() < 0.02
    assert got[4].tolist() == [0, 1, 0]


def test_title_odds_rows(spark):
    t = raw_frames(spark, {
        "races": [dict(raceId=r, year=2001, round=r) for r in (1, 2, 3)], "race_series": [dict(raceId=r, seriesId=4) for r in (1, 2, 3)],
        "results": [dict(resultId=i, raceId=r, driverId=d, points=p) for i, r, d, p in [(1, 1, 10, 5.0), (2, 2, 11, 5.0), (3, 2, 12, None)]],
    })
    assert_rows_equal(rows_of(reports.title_odds(t)), [(4, 2001, 1, 10, 5.0, 1.0), (4, 2001, 2, 10, 5.0, 0.5), (4, 2001, 2, 11, 5.0, 0.5), (4, 2001, 2, 12, 0.0, 0.0)])
