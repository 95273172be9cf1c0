"""Streams fed file by file, stopped and restarted on the same checkpoint,
must end where one batch computation over all the files ends."""

import pytest
from pyspark.sql import functions as F

from paddock.functions.dates import to_date_strict
from paddock.functions.numbers import is_number_win
from paddock.streaming import race_feed
from support import assert_rows_equal, rows_of


def _feed(spark, sf01, table, folder, parts):
    """Split a real table into ``parts`` files under folder/<table>.parquet/,
    with the last file repeating some rows of the first (late copies)."""
    df = spark.read.parquet(f"{sf01}/{table}.parquet")
    pieces = df.randomSplit([1.0] * parts, seed=7)
    files = []
    for i, piece in enumerate(pieces):
        if i == parts - 1:
            piece = piece.unionByName(pieces[0].limit(50))
        path = f"{folder}/{table}.parquet/part{i}"
        piece.coalesce(1).write.parquet(path)
        files.append(path)
    return df


def _run_in_two_goes(spark, runner, tmp_path, sf01, table, parts=3, static=()):
    """Feed the first file, run, stop; feed the rest, run again on the same
    checkpoint; return the final result and the full input."""
    import shutil

    staging = tmp_path / "staging"
    full = _feed(spark, sf01, table, str(staging), parts)
    feed = tmp_path / "feed" / f"{table}.parquet"
    feed.mkdir(parents=True)
    root = str(tmp_path / "run")
    for name in static:
        shutil.copy(f"{sf01}/{name}.parquet", tmp_path / "feed" / f"{name}.parquet")

    def arrive(i):
        for n, f in enumerate(sorted((staging / f"{table}.parquet" / f"part{i}").glob("*.parquet"))):
            shutil.copy(f, feed / f"part{i}-{n}.parquet")

    arrive(0)
    runner(spark, str(tmp_path / "feed"), root, 1)
    for i in range(1, parts):
        arrive(i)
    return runner(spark, str(tmp_path / "feed"), root, 1), full


def test_lap_ingest_restart(spark, sf01, tmp_path):
    got, full = _run_in_two_goes(spark, race_feed.run_lap_ingest, tmp_path, sf01, "lap_times")
    expected = full.select("raceId", "driverId", "lap", "position", "milliseconds").dropDuplicates(["raceId", "driverId", "lap"])
    assert got.count() == expected.count()
    assert_rows_equal(rows_of(got), rows_of(expected))


def test_running_order_restart(spark, sf01, tmp_path):
    got, full = _run_in_two_goes(spark, race_feed.run_running_order, tmp_path, sf01, "lap_times")
    latest = full.groupBy("raceId", "driverId").agg(F.max(F.struct("lap", "position")).alias("m"))
    expected = latest.select("raceId", "driverId", "m.lap", "m.position")
    assert_rows_equal(rows_of(got), rows_of(expected))


def test_pit_totals_restart(spark, sf01, tmp_path):
    got, full = _run_in_two_goes(spark, race_feed.run_pit_stop_totals, tmp_path, sf01, "pit_stops")
    distinct = full.distinct()
    expected = distinct.groupBy("raceId", "driverId").agg(
        F.count_distinct("stop").alias("stops"), F.sum("milliseconds").alias("total_ms")
    )
    assert_rows_equal(rows_of(got), rows_of(expected))


def test_driver_wins_restart(spark, sf01, tmp_path):
    got, full = _run_in_two_goes(spark, race_feed.run_driver_wins, tmp_path, sf01, "results", static=("drivers",))
    drivers = spark.read.parquet(f"{sf01}/drivers.parquet")
    wins = full.filter(is_number_win("position")).dropDuplicates(["resultId"]).groupBy("driverId").count()
    expected = wins.join(drivers, "driverId", "left").select("driverId", "forename", "surname", "count")
    assert_rows_equal(rows_of(got), rows_of(expected))


def test_single_file_table_streams(spark, sf001, tmp_path):
    got = race_feed.run_lap_ingest(spark, sf001, str(tmp_path / "r"))
    assert got.count() == spark.read.parquet(f"{sf001}/lap_times.parquet").dropDuplicates(["raceId", "driverId", "lap"]).count()


@pytest.mark.parametrize(
    "runner,sql",
    [
        (race_feed.run_lap_ingest, race_feed.STREAM_LAP_TIMES_INGEST_SQL),
        (race_feed.run_running_order, race_feed.STREAM_RACE_ORDER_SQL),
        (race_feed.run_pit_stop_totals, race_feed.STREAM_PIT_STOP_TOTALS_SQL),
        (race_feed.run_driver_wins, race_feed.STREAM_DRIVER_WINS_SQL),
    ],
    ids=["ingest", "order", "pits", "wins"],
)
def test_final_tables_match_reference_sql(spark, sf01, duck_sf01, tmp_path, runner, sql):
    from support import assert_matches_sql

    assert_matches_sql(runner(spark, sf01, str(tmp_path / "r")), duck_sf01, sql)


def test_a_replayed_batch_replaces_its_rows(spark, tmp_path):
    from paddock.sources.tables import TableStore

    store = TableStore(spark, str(tmp_path))
    for batch, rows in [(0, [(1, 10), (2, 20)]), (1, [(1, 11)]), (10, [(3, 30), (1, 12)]), (2, [(1, 9)]), (1, [(1, 11)])]:
        df = spark.createDataFrame(rows, "k bigint, v bigint")
        store.write("log", df.withColumn("_batch", F.lit(batch).cast("bigint")), batch=str(batch))
    assert store.read("log").count() == 6
    assert sorted(rows_of(race_feed.current_view(spark, str(tmp_path), "log", ["k"]))) == [(1, 12), (2, 20), (3, 30)]


def test_slowed_field_restart(spark, sf01, tmp_path):
    from paddock.plans.timing import neutralised_laps
    from paddock.sources.raw import FrameSet

    got, full = _run_in_two_goes(spark, race_feed.run_slowed_field, tmp_path, sf01, "lap_times")
    expected = rows_of(neutralised_laps(FrameSet(spark, {"lap_times": full})))
    assert expected
    assert_rows_equal(rows_of(got), expected)


def test_pit_lane_load_restart(spark, sf01, tmp_path):
    """Files split the stops at random, so many arrive late; none may count twice, and what
    is timely must count."""
    got, full = _run_in_two_goes(spark, race_feed.run_pit_lane_load, tmp_path, sf01, "pit_stops", static=("races",))
    dated = full.distinct().join(spark.read.parquet(f"{sf01}/races.parquet").select("raceId", to_date_strict("date").alias("day")), "raceId")
    windows = dated.filter("day IS NOT NULL AND time IS NOT NULL").groupBy("raceId", F.concat(F.left("time", F.lit(4)), F.lit("0")).alias("start"))
    every = {(r["raceId"], r["start"]): r["count"] for r in windows.count().collect()}
    counted = {(r["raceId"], r["window_start"]): r["stops"] for r in got.collect()}
    assert counted and all(stops <= every[window] for window, stops in counted.items())


    # Read as one file, no stop comes after a newer batch.
    whole = race_feed.run_pit_lane_load(spark, sf01, str(tmp_path / "whole"))
    assert {(r["raceId"], r["window_start"]): r["stops"] for r in whole.collect()} == every
