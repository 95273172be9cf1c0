"""Hand-worked cases for rules that are easy to get wrong. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from paddock.functions.clock import clock_ms
from paddock.plans import analytics, quality, summaries, timing
from paddock.sources.exports import infer_types
from support import raw_frames

RACES = [{"raceId": r, "year": 2000 + r, "round": 1, "circuitId": 7, "name": f"Race {r}", "date": f"200{r}-05-01"} for r in (1, 2)]


def result(number, race=1, driver=1, team=1, **more):
    return {"resultId": number, "raceId": race, "driverId": driver, "constructorId": team, "positionOrder": 1, "statusId": 1, **more}


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_untimed_lap_makes_no_leader(spark):
    laps = [(1, 1, 100), (1, 2, 100), (1, 3, 100), (2, 1, 90), (2, 2, None), (2, 3, 90)]
    t = raw_frames(spark, {"lap_times": [{"raceId": 1, "driverId": d, "lap": n, "milliseconds": ms} for d, n, ms in laps]})
    got = {(r["driverId"], r["lap"]): (r["elapsed_ms"], r["gap_ms"]) for r in timing.gap_to_leader(t).collect()}
    assert got == {(1, 1): (100, 10), (1, 2): (200, 0), (1, 3): (300, 0), (2, 1): (90, 0), (2, 2): (None, None), (2, 3): (None, None)}


def test_pole_time_is_that_of_the_first_place(spark):
    entries = [
        {"qualifyId": 1, "raceId": 1, "driverId": 1, "position": 1, "q1": "1:20.000", "q2": "1:19.500", "q3": "1:19.000"},
        {"qualifyId": 2, "raceId": 1, "driverId": 2, "position": 2, "q1": "1:18.000", "q2": "1:20.000", "q3": "\\N"},
    ]
    got = rows(timing.qualifying_gap_to_pole(raw_frames(spark, {"qualifying": entries})), "driverId", "pole_ms", "gap_ms")
    assert got == [(1, 79000, 0), (2, 79000, -1000)]


def test_pole_means_the_first_grid_slot(spark):
    won = {"position": "1", "rank": "1"}
    t = raw_frames(spark, {
        "races": RACES,
        "results": [result(1, grid=6, **won), result(2, race=2, grid=1, **won), result(2, race=2, grid=1, **won)],
        "qualifying": [{"qualifyId": r, "raceId": r, "driverId": 1, "position": 1} for r in (1, 2)],
        "lap_times": [{"raceId": r, "driverId": 1, "lap": 1, "position": 1} for r in (1, 2)],
    })
    assert rows(summaries.pole_conversion(t), "driverId", "poles", "wins_from_pole") == [(1, 1, 1)]
    assert rows(summaries.hat_tricks(t), "driverId", "hat_tricks", "first_year") == [(1, 1, 2002)]
    assert rows(summaries.grand_slams(t), "driverId", "grand_slams", "first_year") == [(1, 1, 2002)]


def test_nobody_is_their_own_team_mate(spark):
    entries = [(1, 1, 1), (2, 1, 4), (3, 2, 3)]
    t = raw_frames(spark, {"results": [result(n, driver=d, positionOrder=place) | {"positionOrder": place} for n, d, place in entries]})
    got = rows(summaries.teammate_head_to_head(t), "driverId", "teammates_faced", "teammates_beaten")
    assert got == [(1, 2, 1), (2, 2, 1)]


def test_strict_cast_fails_even_when_only_counted(spark):
    t = raw_frames(spark, {"results": [result(1, position="3d")]})
    strict = quality.cast_sentinel(t.results, strict=True)
    for action in (strict.count, strict.collect):
        with pytest.raises(Exception, match="does not cast"):
            action()


def test_line_break_is_no_part_of_a_number(spark):
    t = raw_frames(spark, {"results": [result(1, position="3\n", fastestLapSpeed="3.5\n")]})
    assert rows(quality.coerce_result_numbers(t), "position", "fastestLapSpeed") == [(None, None)]
    assert rows(quality.cast_sentinel_lenient(t), "finish_position", "fastest_lap_speed") == [(None, None)]
    text = spark.createDataFrame([("3\n", "1:20.000\n")], "n string, clock string")
    assert infer_types(text.select("n")).first()["inferred"] == "string"
    assert text.select(clock_ms("clock")).first()[0] is None


def test_questions_on_small_tables(spark):
    """Counts with a repeated result, a namesake and a missing name."""
    t = raw_frames(spark, {
        "races": RACES,
        "circuits": [{"circuitId": 7, "name": "Ring"}],
        "drivers": [{"driverId": 1, "forename": "Ada", "surname": "Moor"}, {"driverId": 2, "forename": "Ada", "surname": "Moor"}, {"driverId": 3}],
        "constructors": [{"constructorId": 1, "name": "Reds"}],
        "status_codes": [{"statusId": 1, "status": "Finished"}, {"statusId": 2, "status": "Brakes"}],
        "results": [result(1, position="1"), result(1, position="1"), result(2, race=2, driver=2, position="1"), result(3, driver=3, statusId=2) | {"statusId": 2}],
        "qualifying": [{"qualifyId": 1, "raceId": 1, "driverId": 1, "position": 1}, {"qualifyId": 2, "raceId": 2, "driverId": 2, "position": 1}],
    })
    def total(df):
        return df.agg(F.sum(df.columns[-1])).first()[0]

    assert total(analytics.constructor_wins(t)) == 2
    assert analytics.driver_wins(t).count() == 2 and total(analytics.driver_wins(t)) == 2
    assert total(analytics.pole_positions(t)) == 2
    assert total(analytics.races_per_circuit(t)) == 2
    retired = analytics.retirements_by_year(t).collect()
    assert [(r["year"], r["total_retirements"], r["retirement_percentage"]) for r in retired] == [(2001, 1, 50.0)]
