"""Form, caution stops and stints, on hand-worked rows and against plain versions."""

import itertools
import random

import numpy as np
import pytest

from paddock.plans import form
from support import assert_rows_equal, raw_frames, rows_of

# Series 5 races at circuits 1, 2, 1, 1; race 9 belongs to another series.
RACES = [dict(raceId=r, year=y, round=n, circuitId=c) for r, y, n, c in [(4, 2001, 1, 1), (2, 2001, 2, 2), (3, 2002, 1, 1), (1, 2003, 1, 1), (9, 2001, 3, 1)]]
SERIES = [dict(raceId=r, seriesId=5 if r < 9 else 6) for r in (1, 2, 3, 4, 9)]


def test_form_looks_back_only(spark):
    results = [(1, 4, 10, 3), (2, 4, 10, 1), (3, 2, 10, 5), (4, 1, 10, 2), (5, 9, 10, 9), (6, 3, 11, 1), (6, 3, 11, 1)]
    standings = [(1, 4, 10, 1, 9.0), (7, 2, 10, None, 4.0), (6, 2, 10, 8, 1.0), (8, 3, 10, 2, 5.0), (9, 1, 10, 1, 99.0)]
    t = raw_frames(spark, {
        "races": RACES, "race_series": SERIES,
        "results": [dict(resultId=i, raceId=r, driverId=d, positionOrder=p) for i, r, d, p in results],
        "driver_standings": [dict(driverStandingsId=i, raceId=r, driverId=d, position=p, points=n) for i, r, d, p, n in standings],
    })
    assert_rows_equal(rows_of(form.pre_race_form(t)), [
        (1, 4, 10, 0, 0, None, None, None, None), (2, 4, 10, 0, 0, None, None, None, None),
        (3, 2, 10, 1, 0, 1.0, 4, 1, 9.0), (4, 1, 10, 2, 1, 3.0, 3, 2, 5.0),
        (5, 9, 10, 0, 0, None, None, None, None), (6, 3, 11, 0, 0, None, None, None, None),
    ])


def test_form_takes_the_latest_five(spark):
    races = [dict(raceId=r, year=2000 + r, round=1, circuitId=1) for r in range(9)]
    t = raw_frames(spark, {
        "races": races, "race_series": [dict(raceId=r, seriesId=1) for r in range(9)],
        "results": [dict(resultId=r, raceId=r, driverId=1, positionOrder=r * r) for r in range(9) if r != 5],
        "driver_standings": [dict(driverStandingsId=r, raceId=r, driverId=1, position=r) for r in (0, 5)],
    })
    got = {r["raceId"]: (r["recent_order"], r["standing_race"]) for r in form.pre_race_form(t).collect()}
    assert got[8] == ((49 + 36 + 16 + 9 + 4) / 5, 5) and got[1] == (0.0, 0) and got[6] == ((16 + 9 + 4 + 1) / 5, 5)


def test_caution_stops(spark):
    """Laps 4 and 5 are slow for everyone. Driver 1 stops on both, driver 2 on lap 7."""
    order = {1: {3: 1, 6: 3}, 2: {3: 2, 6: 1}, 3: {3: 3}}
    laps = [dict(raceId=1, driverId=d, lap=n, position=order[d].get(n, 9), milliseconds=150_000 if n in (4, 5) else 100_000) for d in order for n in range(1, 9) if (d, n) != (3, 6)]
    stops = [dict(raceId=1, driverId=d, stop=s, lap=n) for d, s, n in [(1, 1, 4), (1, 1, 4), (1, 2, 5), (2, 1, 7), (3, 1, None)]]
    t = raw_frames(spark, {"lap_times": laps + laps[:5], "pit_stops": stops})
    assert_rows_equal(rows_of(form.caution_stops(t)), [(1, 4, 5, 2, 1, -2.0, 1.0)])
    assert_rows_equal(rows_of(form.caution_stops(raw_frames(spark, {"lap_times": laps}))), [(1, 4, 5, 0, 0, None, -0.5)])


def plain_split(laps, times):
    """The cheapest of all splits, tried one by one."""
    def cost(a, b):
        x, y = np.array(laps[a:b], float), np.array(times[a:b], float)
        return ((y - np.polyval(np.polyfit(x, y, 1), x)) ** 2).sum() + form.STINT_COST

    best = None
    for n in range(len(laps) // 3):
        for cuts in itertools.combinations(range(3, len(laps) - 2), n):
            edges = [0, *cuts, len(laps)]
            if min(b - a for a, b in zip(edges, edges[1:])) >= 3:
                total = sum(cost(a, b) for a, b in zip(edges, edges[1:]))
                if best is None or total < best[0] - 1:
                    best = total, edges
    return [(laps[a], laps[b - 1]) for a, b in zip(best[1], best[1][1:])]


def test_stints_are_the_cheapest_split(spark):
    rng = random.Random(3)
    rows, expected = [], {}
    for driver in range(30):
        laps = sorted(rng.sample(range(2, 40), rng.randrange(3, 14)))
        times = [90_000 + 400 * (n % rng.choice([7, 9])) + rng.randrange(900) + (4000 if n > 20 else 0) for n in laps]
        rows += [(1, driver, n, ms) for n, ms in zip(laps, times)] + [(1, driver, 1, 95_000), (1, driver, 41, 300_000), (1, driver, 42, None)]
        expected[driver] = plain_split(laps, times)
    got = {}
    for r in form.driver_stints(spark.createDataFrame(rows + rows[:4] + [(2, 1, 1, 9), (2, 1, 2, 9)], "raceId long, driverId long, lap int, milliseconds long")).collect():
        got.setdefault(r["driverId"], []).append((r["stint"], r["first_lap"], r["last_lap"]))
    assert {d: [s[1:] for s in sorted(stints)] for d, stints in got.items()} == expected


def test_wear_is_the_slope(spark):
    rows = [(1, 1, n, 90_000 + 150 * (n if n < 15 else n - 15)) for n in range(2, 30)]
    got = rows_of(form.driver_stints(spark.createDataFrame(rows, "raceId long, driverId long, lap int, milliseconds long")))
    assert_rows_equal(got, [(1, 1, 1, 2, 14, 13, 150.0), (1, 1, 2, 15, 29, 15, 150.0)], rel=1e-6)
    assert pytest.approx(150.0) == got[0][6]
