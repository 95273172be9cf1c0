"""Season questions on hand-worked rows."""

import pytest

from paddock.plans import seasons, timing
from support import assert_rows_equal, raw_frames, rows_of


def _result(result, race, driver, place, points=0.0, team=1, grid=1):
    return dict(
        resultId=result, raceId=race, driverId=driver, constructorId=team, grid=grid,
        position=str(place), positionOrder=place, points=points, statusId=1,
    )


# One series: races 1 and 2 in 2001, race 3 in 2002. Race 9 belongs to no series.
RACES = [dict(raceId=r, year=y, round=n, circuitId=1) for r, y, n in [(1, 2001, 1), (2, 2001, 2), (3, 2002, 1), (9, 2001, 3)]]
SERIES = [dict(raceId=r, seriesId=5) for r in (1, 2, 3)]


def test_standings_check_finds_wrong_missing_and_repeated_points(spark):
    first = _result(1, 1, 10, 1, 10.0)
    standings = [(1, 1, 10, 10.0), (2, 2, 10, 12.0), (2, 2, 10, 12.0), (3, 2, 10, 18.0)]
    t = raw_frames(spark, {
        "races": RACES, "race_series": SERIES,
        "results": [first, first, _result(2, 1, 11, 2, 6.0), _result(3, 2, 10, 1, 8.0), _result(4, 3, 10, 1, 5.0)],
        "driver_standings": [dict(driverStandingsId=i, raceId=r, driverId=d, points=p) for i, r, d, p in standings],
    })
    # Race 3 has no published standings; driver 11 is missing from those of races 1 and 2.
    expected = [(1, 5, 2001, 11, 0.0, 6.0), (2, 5, 2001, 11, 0.0, 6.0), (2, 5, 2001, 10, 12.0, 18.0)]
    assert_rows_equal(rows_of(seasons.standings_check(t)), expected)


def test_champions_share_a_title_on_equal_points(spark):
    rows = [(1, 1, 10, 1, 9.0), (2, 2, 10, 1, 20.0), (3, 2, 11, 1, 20.0), (4, 2, 12, 3, 4.0), (5, 3, 12, 1, 7.0)]
    t = raw_frames(spark, {
        "races": RACES, "race_series": SERIES, "drivers": [dict(driverId=10, forename="Ann", surname="Lee")],
        "driver_standings": [
            dict(driverStandingsId=i, raceId=r, driverId=d, position=p, points=n, wins=1) for i, r, d, p, n in rows
        ],
    })
    expected = [
        (5, 2001, "driver", 10, "Ann Lee", 20.0, 1, 0.0),
        (5, 2001, "driver", 11, None, 20.0, 1, 0.0),
        (5, 2002, "driver", 12, None, 7.0, 1, None),
    ]
    assert_rows_equal(rows_of(seasons.season_champions(t)), expected)


def test_streaks_run_across_seasons_and_the_earliest_counts(spark):
    t = raw_frames(spark, {
        "races": RACES, "race_series": SERIES,
        "results": [
            _result(1, 1, 10, 1), _result(2, 3, 10, 1), _result(3, 9, 10, 1),  # missed race 2
            _result(4, 1, 11, 1), _result(5, 2, 11, 2), _result(6, 3, 11, 1),
        ],
    })
    assert_rows_equal(rows_of(seasons.winning_streaks(t)), [(5, 10, 2, 1, 3), (5, 11, 1, 1, 1)])


def test_one_slow_driver_does_not_neutralise_a_lap(spark):
    times = {1: (100, 100, 100), 2: (100, 100, 300), 3: (120, 120, 121), 4: (100, 100, None)}
    laps = [dict(raceId=1, driverId=d, lap=n, milliseconds=ms) for n, row in times.items() for d, ms in enumerate(row)]
    t = raw_frames(spark, {"lap_times": laps + laps})
    assert_rows_equal(rows_of(timing.neutralised_laps(t)), [(1, 3, 3, 120.0, 100.0)])


def test_team_mate_ratings_solve_their_equations(spark):
    # 10 beats 11 twice and loses once; 12 shares a team with nobody.
    rows = [(1, 10, 1), (1, 11, 2), (2, 10, 1), (2, 11, 2), (3, 11, 1), (3, 10, 2)]
    results = [_result(i, r, d, p) for i, (r, d, p) in enumerate(rows)] + [_result(9, 1, 12, 3, team=2)]
    t = raw_frames(spark, {"results": results + results[:2]})
    # Each passes 85% of its rating to the only other driver.
    found = {r.driverId: r for r in seasons.teammate_ranking(t).collect()}
    assert {d: (r.duels, r.won) for d, r in found.items()} == {10: (3, 2), 11: (3, 1)}
    assert found[10].score == pytest.approx(0.5, rel=0.01) and found[11].score == pytest.approx(0.5, rel=0.01)


def test_prediction_ignores_what_is_known_only_after_the_race(spark):
    races = [dict(raceId=r, year=2024 if r > 4 else 2000, round=r, circuitId=1) for r in range(1, 7)]
    past = [_result(10 * r + d, r, d, d, grid=d) for r in range(1, 5) for d in (1, 2, 3)]
    ahead = [(r, d) for r in (5, 6) for d in (1, 2, 3)]
    runs = []
    for flip in (False, True):
        coming = [_result(10 * r + d, r, d, 4 - d if flip else d, grid=d) for r, d in ahead]
        t = raw_frames(spark, {"races": races, "results": past + coming})
        runs.append(sorted(rows_of(seasons.predict_finishing_order(t))))
    assert runs[0] == runs[1] == [(10 * r + d, r, d, d) for r, d in ahead]


def test_season_questions_accept_empty_tables(spark):
    t = raw_frames(spark, {})
    for ask in (seasons.standings_check, seasons.season_champions, seasons.winning_streaks, seasons.teammate_ranking,
                seasons.predict_finishing_order, timing.neutralised_laps):
        assert ask(t).collect() == []
