"""Physical-plan checks: the shapes the jobs rely on at scale."""

import contextlib
import io

import pytest

from paddock.plans import analytics, quality, summaries, timing
from paddock.sources.raw import RaceData


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line and f"/{table}.parquet" in line]


def test_retirements_scan_results_once(spark, sf01):
    assert len(_scans(plan_of(analytics.retirements_by_year(RaceData(spark, sf01))), "results")) == 1


def test_scans_read_only_needed_columns(spark, sf01):
    t = RaceData(spark, sf01)
    (scan,) = _scans(plan_of(analytics.pole_positions(t)), "qualifying")
    assert "ReadSchema: struct<driverId:bigint,position:int>" in scan
    assert "EqualTo(position,1)" in scan
    (scan,) = _scans(plan_of(timing.laps_led(t)), "lap_times")
    assert "EqualTo(position,1)" in scan and "milliseconds" not in scan.split("ReadSchema")[1]
    races = _scans(plan_of(analytics.results_by_year_rank(t)), "races")
    assert any("EqualTo(year,2024)" in s for s in races)


def test_sizing_conf_scales_partitions():
    from paddock.session import TARGET_PARTITION_BYTES, sizing_conf

    assert sizing_conf(1)["spark.sql.shuffle.partitions"] == "1"
    assert sizing_conf(10 * TARGET_PARTITION_BYTES + 1)["spark.sql.shuffle.partitions"] == "11"
    big = sizing_conf(100 * 1024**4)
    assert big["spark.sql.shuffle.partitions"] == "409600"
    assert big["spark.sql.files.maxPartitionBytes"] == str(TARGET_PARTITION_BYTES)


def test_added_queries_prune_their_scans(spark, sf01):
    t = RaceData(spark, sf01)
    plan = plan_of(timing.lap_time_consistency(t))
    (laps,) = _scans(plan, "lap_times")
    assert "ReadSchema: struct<raceId:bigint,driverId:bigint,lap:int,milliseconds:bigint>" in laps
    (stops,) = _scans(plan, "pit_stops")
    assert "ReadSchema: struct<raceId:bigint,driverId:bigint,lap:int>" in stops
    qualis = _scans(plan_of(timing.qualifying_gap_to_pole(t)), "qualifying")
    assert qualis and all(
        "ReadSchema: struct<qualifyId:bigint,raceId:bigint,driverId:bigint,q1:string,q2:string,q3:string>" in s
        or "ReadSchema: struct<raceId:bigint,position:int,q1:string,q2:string,q3:string>" in s
        for s in qualis
    )
    scans = _scans(plan_of(summaries.teammate_head_to_head(t)), "results")
    assert scans and all(
        "ReadSchema: struct<resultId:bigint,raceId:bigint,driverId:bigint,constructorId:bigint,positionOrder:int>" in s
        for s in scans
    )


def test_clash_check_prunes_the_loaded_table(spark, tmp_path):
    from paddock.operators.integrity import clashing_keys

    loaded = spark.range(0, 1000).selectExpr("id AS resultId", "id % 7 AS v")
    loaded.write.parquet(str(tmp_path / "loaded"))
    existing = spark.read.parquet(str(tmp_path / "loaded"))
    batch = spark.createDataFrame([(998, 1), (1500, 2), (None, 3)], "resultId bigint, v bigint")
    clashes = clashing_keys(batch, existing, ["resultId"])
    assert [r[0] for r in clashes.collect()] == [998]
    scans = [line for line in plan_of(clashes).splitlines() if "FileScan parquet" in line]
    assert scans and all(
        "GreaterThanOrEqual(resultId,998)" in scan and "LessThanOrEqual(resultId,1500)" in scan for scan in scans
    )
    nothing = spark.createDataFrame([(None, 3)], "resultId bigint, v bigint")
    assert clashing_keys(nothing, existing, ["resultId"]).collect() == []


def test_references_read_each_child_table_once(spark, sf01):
    plan = plan_of(quality.foreign_key_violations(RaceData(spark, sf01)))
    for child in ("results", "qualifying", "lap_times", "pit_stops", "driver_standings", "constructor_standings"):
        assert len(_scans(plan, child)) == 1, child
