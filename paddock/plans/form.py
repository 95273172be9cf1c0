"""What a race's history says: form before each race, stops while the field was
slowed, and stints recovered from lap times alone."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.operators.dedup import LAP_KEY, distinct_laps, distinct_results
from paddock.plans.timing import neutralised_laps

# How many of a driver's latest races make up their recent form.
RECENT = 5
# What a further stint costs, in squared milliseconds: it must explain that much.
STINT_COST = 5_000_000
SHORTEST_STINT = 3
STINT = T.ArrayType(
    T.StructType().add("stint", "integer").add("first_lap", "integer").add("last_lap", "integer").add("laps", "long").add("wear", "double")
)


def pre_race_form(t) -> DataFrame:
    """For each result, what was known of the driver before that race in its series.

    Starts, starts at the same circuit, the mean finishing order of the latest five
    races, and the latest published standing. Results and standings become one row for
    each race and driver; one sorted pass over a driver's rows in a series then looks back
    from each race, so no race is joined with the races before it.
    """
    raced = t.results.groupBy("raceId", "driverId").agg(F.min("positionOrder").alias("order"))
    standing = F.max(F.struct("driverStandingsId", "position", "points")).alias("standing")
    published = t.driver_standings.groupBy("raceId", "driverId").agg(standing)
    races = t.races.select("raceId", "year", "round", "circuitId").join(t.race_series.select("raceId", "seriesId").distinct(), "raceId")
    rows = raced.join(published, ["raceId", "driverId"], "full").join(races, "raceId")

    career = Window.partitionBy("seriesId", "driverId")
    before = career.orderBy("year", "round", "raceId").rowsBetween(Window.unboundedPreceding, -1)
    here = Window.partitionBy("seriesId", "driverId", "circuitId").orderBy("year", "round", "raceId").rowsBetween(Window.unboundedPreceding, -1)
    held = F.when(F.col("standing").isNotNull(), F.struct("raceId", "standing.position", "standing.points"))
    known = rows.select(
        "raceId", "seriesId", "driverId", "order", F.count("order").over(before).alias("starts"), F.count("order").over(here).alias("circuit_starts"),
        F.last(held, ignorenulls=True).over(before).alias("latest"),
    )
    # A start's number is the count of those before it, so the latest five are a range of numbers.
    recent = career.orderBy("starts").rangeBetween(-RECENT, -1)
    known = known.withColumn("recent_order", F.avg("order").over(recent)).filter(F.col("order").isNotNull())
    found = distinct_results(t.results, "raceId", "driverId").join(known, ["raceId", "driverId"])
    return found.select(
        "resultId", "raceId", "driverId", "starts", "circuit_starts", "recent_order", F.col("latest.raceId").alias("standing_race"),
        F.col("latest.position").alias("standing_position"), F.col("latest.points").alias("standing_points"),
    )


def caution_stops(t) -> DataFrame:
    """Each unbroken run of slowed laps, who stopped in it, and the mean places that those
    who stopped and those who stayed out gained over it.

    Stops meet the slowed laps by race and lap, so no stop is compared with a period.
    """
    turn = F.row_number().over(Window.partitionBy("raceId").orderBy("lap"))
    slowed = neutralised_laps(t).select("raceId", "lap", (F.col("lap") - turn).alias("run"))
    whole = Window.partitionBy("raceId", "run")
    slowed = slowed.select("raceId", "lap", F.min("lap").over(whole).alias("first_lap"), F.max("lap").over(whole).alias("last_lap"))
    period = ["raceId", "first_lap"]
    periods = slowed.filter("lap = first_lap").drop("lap")

    stopped = t.pit_stops.select("raceId", "driverId", "stop", "lap").join(slowed, ["raceId", "lap"])
    stopped = stopped.groupBy(*period, "driverId").agg(F.count_distinct("stop").alias("stops"))
    sides = F.array(F.struct((F.col("first_lap") - 1).alias("lap"), F.lit(1).alias("sign")), F.struct((F.col("last_lap") + 1).alias("lap"), F.lit(-1).alias("sign")))
    edges = periods.select(*period, F.explode(sides).alias("edge")).select(*period, "edge.*")
    # Few laps lie beside a period, so copies are dropped after the join.
    known = t.lap_times.select(*LAP_KEY, "position").filter(F.col("position").isNotNull())
    placed = known.join(edges, ["raceId", "lap"]).distinct()
    placed = placed.groupBy(*period, "driverId").agg(F.sum(F.col("position") * F.col("sign")).alias("gain"), F.count_distinct("sign").alias("sides"))
    placed = placed.filter("sides = 2")
    drivers = stopped.join(placed, [*period, "driverId"], "full").groupBy(*period).agg(
        F.sum("stops").alias("stops"), F.count("stops").alias("drivers"),
        F.avg(F.when(F.col("stops").isNotNull(), F.col("gain"))).alias("stopped_gain"),
        F.avg(F.when(F.col("stops").isNull(), F.col("gain"))).alias("stayed_gain"),
    )
    none = F.lit(0).cast("long")
    return periods.join(drivers, period, "left").select(
        *period, "last_lap", F.coalesce("stops", none).alias("stops"), F.coalesce("drivers", none).alias("drivers"), "stopped_gain", "stayed_gain"
    )


def _line_costs(sums: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances from their least-squares line, and its slope, of the laps from each
    start up to ``end``. ``sums`` holds running sums of 1, x, y, xx, xy and yy."""
    n, x, y, xx, xy, yy = (sums[:, end : end + 1] - sums[:, : end - SHORTEST_STINT + 1]).transpose(2, 0, 1)
    spread, joint = xx - x * x / n, xy - x * y / n
    slope = joint / np.where(spread > 0, spread, 1)
    return np.maximum(yy - y * y / n - slope * joint, 0), slope


def split_stints(laps: list[np.ndarray], times: list[np.ndarray]) -> list[list[dict]]:
    """The cheapest split of each driver's laps into stints, by dynamic programming over
    the last stint's first lap, for many drivers at once."""
    sizes = np.array([len(lap) for lap in laps])
    longest = max(sizes.max(initial=0), SHORTEST_STINT)
    x, y, real = (np.zeros((len(laps), longest)) for _ in range(3))
    for row, (lap, time) in enumerate(zip(laps, times)):
        if len(lap):  # small numbers keep the sums exact
            x[row, : len(lap)], y[row, : len(lap)], real[row, : len(lap)] = lap - lap[0], time - time[0], 1
    sums = np.zeros((len(laps), longest + 1, 6))
    sums[:, 1:] = np.cumsum(np.stack((real, x, y, x * x, x * y, y * y), 2), axis=1)
    sums[:, 1:, 0] = np.arange(1, longest + 1)  # no division by zero past a driver's last lap
    best = np.full((len(laps), longest + 1), np.inf)
    best[:, 0] = 0
    back, slopes = np.zeros((len(laps), longest + 1), int), np.zeros((len(laps), longest + 1))
    rows = np.arange(len(laps))
    for end in range(SHORTEST_STINT, longest + 1):
        cost, slope = _line_costs(sums, end)
        # The tiny extra makes fewer stints win where costs are equal.
        total = best[:, : end - SHORTEST_STINT + 1] + cost + STINT_COST + 1e-4
        start = total.argmin(1)
        best[:, end], back[:, end], slopes[:, end] = total[rows, start], start, slope[rows, start]
    found = []
    for row, end in enumerate(sizes.tolist()):
        stints = []
        while end >= SHORTEST_STINT:
            start = int(back[row, end])
            stints.append((laps[row][start], laps[row][end - 1], end - start, slopes[row, end]))
            end = start
        names = ("first_lap", "last_lap", "laps", "wear")
        found.append([{"stint": i, **dict(zip(names, stint))} for i, stint in enumerate(reversed(stints), 1)])
    return found


@F.arrow_udf(STINT)
def _stints(rows: pa.Array) -> pa.Array:
    found = []
    for at in range(0, len(rows), 500):
        part = rows.slice(at, 500).to_pylist()
        laps, times = ([np.array([lap[c] for lap in row], np.int64) for row in part] for c in ("lap", "milliseconds"))
        found += split_stints(laps, times)
    kind = pa.struct([("stint", pa.int32()), ("first_lap", pa.int32()), ("last_lap", pa.int32()), ("laps", pa.int64()), ("wear", pa.float64())])
    return pa.array(found, pa.list_(kind))


def driver_stints(laps: DataFrame) -> DataFrame:
    """Each driver's race split into stints, with their tyre wear in milliseconds a lap.

    ``laps`` has ``raceId, driverId, lap, milliseconds``. Lap 1 and laps of 1.1 times the
    driver's median or more are left out. A split costs ``STINT_COST`` for each stint and
    the squared distances of its laps from their least-squares line; the cheapest one is
    taken. One row's arrays hold one driver's laps of one race.
    """
    timed = distinct_laps(laps.filter(F.col("milliseconds").isNotNull()), "milliseconds")
    driven = timed.groupBy("raceId", "driverId").agg(
        F.median("milliseconds").alias("pace"), F.sort_array(F.collect_list(F.struct("lap", "milliseconds"))).alias("laps")
    )
    steady = F.filter("laps", lambda lap: (lap["lap"] > 1) & (lap["milliseconds"] * 10 < F.col("pace") * 11))
    split = driven.select("raceId", "driverId", steady.alias("laps")).filter(F.size("laps") >= SHORTEST_STINT)
    return split.select("raceId", "driverId", F.inline(_stints("laps")))
