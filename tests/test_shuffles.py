"""Large tables must be shuffled as few times, and as narrow, as their question allows."""

import pytest

from paddock.operators.integrity import clashing_keys, crowded_runs, key_violations
from paddock.plans import  timing
from support import raw_frames

LAPS = [{"raceId": r, "driverId": d, "lap": n, "position": d, "time": "1:30.5", "milliseconds": 90_500 + n} for r in (1, 2) for d in (1, 2) for n in range(1, 70)]


def exchanges(df):
    """The columns that the plan shuffles by."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.split("Exchange hashpartitioning(")[1] for line in plan.splitlines() if "Exchange hashpartitioning(" in line]


@pytest.mark.parametrize("rows", [[(1, 5), (1, 6), (2, 5), (-1, -5), (1, 69)], [(1, 5), (1, 5)], [(1, 70), (1, -70), (1, -70)], [(None, 1)], [(1, None)], []])
def test_crowded_runs_find_what_key_violations_name(spark, rows):
    df = spark.createDataFrame(rows, "a long, b int")
    for keys in (["a", "b"], ["b"]):
        assert crowded_runs(df, keys).isEmpty() == key_violations(df, keys).isEmpty()


def test_loaded_keys_are_looked_up_in_runs(spark):
    held = [(a, b) for a in (1, 2, None) for b in (-70, -1, 0, 63, 64, 200, None)]
    batch = [(a, b) for a in (2, 3, None) for b in (-70, -2, 0, 63, 63, 65, None)]
    frames = [spark.createDataFrame(rows, "a long, b int") for rows in (batch, held)]
    found = clashing_keys(*frames, ["a", "b"])
    assert found._jdf.queryExecution().executedPlan().toString().count("partial_bit_or") == 2
    assert found.schema == frames[0].schema
    assert sorted(map(tuple, found.collect())) == [(2, -70), (2, 0), (2, 63)]
    assert sorted(r.b for r in clashing_keys(*frames, ["b"]).collect()) == [-70, 0, 63]


def test_even_laps_shuffle_the_laps_once(spark):
    t = raw_frames(spark, {"lap_times": [*LAPS, LAPS[0]], "pit_stops": [{"raceId": 1, "driverId": 1, "stop": 1, "lap": 5}]})
    found = timing.lap_time_consistency(t)
    assert len(exchanges(found)) == 2  # laps and stops
    assert {(r.raceId, r.driverId): r.laps for r in found.collect()} == {(1, 1): 67, (1, 2): 69, (2, 1): 69, (2, 2): 69}


def test_slowed_laps_shuffle_the_laps_once(spark):
    found = timing.neutralised_laps(raw_frames(spark, {"lap_times": LAPS}))
    assert len([by for by in exchanges(found) if "lap" in by]) == 1
