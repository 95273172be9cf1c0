"""Duplicate drivers, drivers in spans of years, near circuits and shorter calendars."""

import itertools
import math
import random

import numpy as np

from paddock.plans import people, places
from paddock.sources.tables import TableStore
from support import assert_rows_equal, raw_frames, rows_of


def test_duplicate_drivers(spark):
    """Invented drivers."""
    rows = [
        (1, "José", "Núñez", "ES", "1990-01-01"), (2, "JOSE ", " NUNEZ ", "ES", None), (3, "Jose", "Nunes", "ES", "1990-01-01"),
        (4, "Jose", "Nunez", "PT", None), (5, "Jose", "Nunez", None, None), (6, "Jose", "Nuñez", "ES", "1991-01-01"),
        (7, "Bo", "Øst", "DK", None), (8, "Bo", "Ost", "DK", None), (9, "Bo", "st", "DK", None), (10, None, None, "DK", None), (11, None, "X", "DK", "x"),
    ]
    t = raw_frames(spark, {
        "drivers": [dict(driverId=i, forename=f, surname=s, nationality=n, dob=d) for i, f, s, n, d in rows],
        "results": [dict(resultId=i, raceId=r, driverId=d) for i, (r, d) in enumerate([(1, 7), (1, 8), (2, 1), (3, 2)])],
    })
    assert_rows_equal(rows_of(people.duplicate_drivers(t)), [(1, 2, 0), (1, 3, 1), (2, 3, 1), (2, 6, 0), (7, 9, 1), (8, 9, 1), (10, 11, 1)])


def test_drivers_in_any_span(spark, tmp_path):
    rng = random.Random(1)
    raced = [(y, d) for y in (1990, 1991, 1994) for d in rng.sample(range(5000), 2000)]
    t = raw_frames(spark, {
        "races": [dict(raceId=y, year=y) for y in (1990, 1991, 1992, 1994)],
        "results": [dict(resultId=i, raceId=y, driverId=d) for i, (y, d) in enumerate(raced)] + [dict(resultId=-1, raceId=7, driverId=9999)],
    })
    store = TableStore(spark, str(tmp_path))
    people.store_driver_sketches(t, store)
    got = {(r[0], r[1]): r[2] for r in rows_of(people.drivers_in_any_span(store))}
    exact = {(a, b): len({d for y, d in raced if a <= y <= b}) for a, b in itertools.combinations_with_replacement((1990, 1991, 1994), 2)}
    assert got.keys() == exact.keys() and all(abs(got[s] - exact[s]) <= 0.05 * exact[s] for s in exact)


def km(a, b):
    x, y = ([math.cos(math.radians(p[0])) * math.cos(math.radians(p[1])), math.cos(math.radians(p[0])) * math.sin(math.radians(p[1])), math.sin(math.radians(p[0]))] for p in (a, b))
    return 2 * 6371 * math.asin(min(1, math.dist(x, y) / 2))


def test_nearest_circuits_equal_a_plain_search(spark):
    rng = random.Random(7)
    at = {i: (rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(60)}
    at |= {100 + i: (10.0, 20.0 + i * 1e-4) for i in range(25)} | {200: (89.9, 10.0), 201: (89.9, -170.0), 202: (0.0, 179.99), 203: (0.0, -179.99), 204: (10.0, 20.0)}
    rows = [dict(circuitId=i, lat=p[0], lng=p[1]) for i, p in at.items()] + [dict(circuitId=300, lat=1.0), dict(circuitId=301, lat=1.0, lng=float("nan"))]
    got = {}
    for c, place, other, distance in sorted(rows_of(places.nearest_circuits(raw_frames(spark, {"circuits": rows})))):
        got.setdefault(c, []).append((other, distance))
    for c, p in at.items():
        best = sorted((round(km(p, q), 6), o) for o, q in at.items() if o != c)[:3]
        assert [o for o, _ in got[c]] == [o for _, o in best] or np.allclose([d for _, d in got[c]], [d for d, _ in best], atol=1e-4)
        assert np.allclose([d for _, d in got[c]], [d for d, _ in best], atol=1e-4)
    assert len(got) == len(at)
    few = raw_frames(spark, {"circuits": rows[:2]})
    assert [r[:3] for r in sorted(rows_of(places.nearest_circuits(few)))] == [(0, 1, 1), (1, 1, 0)]


def test_calendar_can_not_be_shortened_by_one_change(spark):
    rng = random.Random(5)
    circuits = [dict(circuitId=i, lat=rng.uniform(-60, 60), lng=rng.uniform(-180, 180)) for i in range(12)] + [dict(circuitId=50)]
    races = [dict(raceId=100 - i, year=2001, round=i // 2, circuitId=i % 12) for i in range(14)] + [dict(raceId=1, year=2001, round=0, circuitId=50), dict(raceId=2, year=2002, round=1, circuitId=3)]
    t = raw_frames(spark, {"circuits": circuits, "races": races, "race_series": [dict(raceId=r["raceId"], seriesId=1) for r in races]})
    rows = {r["raceId"]: r for r in places.shorter_calendar(t).collect()}
    assert len(rows) == 15 and rows[2]["new_km"] == 0
    where = {r["raceId"]: (circuits[r["circuitId"]]["lat"], circuits[r["circuitId"]]["lng"]) for r in races if r["circuitId"] < 50}
    season = [r for r in rows.values() if r["year"] == 2001]
    old, new = ([r["raceId"] for r in sorted(season, key=lambda r: r[place])] for place in ("old_place", "new_place"))

    def total(order):
        return sum(km(where[a], where[b]) for a, b in zip(order, order[1:]))

    assert old == sorted(old, key=lambda r: ((100 - r) // 2, r)) and new[0] == old[0]
    assert math.isclose(total(old), sum(r["old_km"] for r in season), rel_tol=1e-9) and math.isclose(total(new), sum(r["new_km"] for r in season), rel_tol=1e-9)
    least = total(new) - 1
    for i, j in itertools.combinations(range(1, len(new) + 1), 2):
        assert total(new[:i] + new[i:j][::-1] + new[j:]) >= least
    for i, j in itertools.product(range(1, len(new)), repeat=2):
        rest = new[:i] + new[i + 1 :]
        assert total(rest[:j] + [new[i]] + rest[j:]) >= least
