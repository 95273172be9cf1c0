"""Lap and pit-stop timing queries.

``lap_times`` is by far the largest table (hundreds of rows per race, one
driver may hold a tenth of them), so every query here keeps it to at most one
shuffle of its narrowest projection, aggregates map-side first, and never
groups all laps of a hot key into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.clock import clock_ms
from paddock.functions.rules_sql import sql_clock_ms
from paddock.operators.dedup import LAP_KEY, distinct_laps

# Rank accuracy of the approximate quantiles: the returned value's rank is
# within n / QUANTILE_ACCURACY of the exact one.
QUANTILE_ACCURACY = 2000


def fastest_lap_per_race(t) -> DataFrame:
    """Fastest lap of each race, with who set it and on which lap (ties give
    several rows).

    The per-race minimum is a map-side partial aggregate; only laps equal to
    their race's minimum survive the join back, and only those few rows are
    reduced to one per lap key. The large table is never deduplicated whole.
    """
    laps = t.lap_times.select("raceId", "driverId", "lap", "milliseconds").filter(
        F.col("milliseconds").isNotNull()
    )
    best = laps.groupBy("raceId").agg(F.min("milliseconds").alias("milliseconds"))
    return laps.join(best, ["raceId", "milliseconds"]).dropDuplicates(LAP_KEY).select(
        "raceId", "driverId", "lap", "milliseconds"
    )


FASTEST_LAP_PER_RACE_SQL = """
SELECT DISTINCT l.raceId, l.driverId, l.lap, l.milliseconds
FROM lap_times l
JOIN (SELECT raceId, MIN(milliseconds) AS best FROM lap_times GROUP BY raceId) b
  ON b.raceId = l.raceId AND b.best = l.milliseconds
"""


def lap_time_summary(t) -> DataFrame:
    """Per race and driver: distinct laps timed, total, best and mean lap.

    One shuffle by (race, driver) serves both the copies and the sums.
    """
    return (
        distinct_laps(t.lap_times, "milliseconds")
        .groupBy("raceId", "driverId")
        .agg(
            F.count(F.lit(1)).alias("laps"),
            F.sum("milliseconds").alias("total_ms"),
            F.min("milliseconds").alias("best_ms"),
            F.avg("milliseconds").alias("mean_ms"),
        )
    )


LAP_TIME_SUMMARY_SQL = """
SELECT raceId, driverId, COUNT(*) AS laps, SUM(milliseconds) AS total_ms,
       MIN(milliseconds) AS best_ms, AVG(milliseconds) AS mean_ms
FROM (SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times)
GROUP BY raceId, driverId
"""


def laps_led(t) -> DataFrame:
    """Per race, laps each driver led (running position 1), with the first
    and last such lap. The position filter is pushed into the scan."""
    led = distinct_laps(t.lap_times.filter(F.col("position") == 1))
    return led.groupBy("raceId", "driverId").agg(
        F.count(F.lit(1)).alias("laps_led"),
        F.min("lap").alias("first_led"),
        F.max("lap").alias("last_led"),
    )


LAPS_LED_SQL = """
SELECT raceId, driverId, COUNT(*) AS laps_led, MIN(lap) AS first_led, MAX(lap) AS last_led
FROM (SELECT DISTINCT raceId, driverId, lap FROM lap_times WHERE position = 1)
GROUP BY raceId, driverId
"""


def pit_stop_summary(t) -> DataFrame:
    """Per race: pit stops (distinct rows), drivers who stopped, total and
    mean stop time, long interruptions included. Copies collapse map-side
    before the shuffle, and the per-race aggregate is partial."""
    stops = t.pit_stops.distinct()
    return stops.groupBy("raceId").agg(
        F.count(F.lit(1)).alias("stops"),
        F.count_distinct("driverId").alias("drivers"),
        F.sum("milliseconds").alias("total_ms"),
        F.avg("milliseconds").alias("mean_ms"),
    )


PIT_STOP_SUMMARY_SQL = """
SELECT raceId, COUNT(*) AS stops, COUNT(DISTINCT driverId) AS drivers,
       SUM(milliseconds) AS total_ms, AVG(milliseconds) AS mean_ms
FROM (SELECT DISTINCT * FROM pit_stops)
GROUP BY raceId
"""


def fastest_pit_stops(t, k: int = 10) -> DataFrame:
    """The ``k`` shortest distinct pit stops, every stop tied with the k-th
    included, shortest first.

    The k-th smallest time comes from a distributed top-k (each partition
    keeps only k values) and is applied as a scalar subquery, so no row is
    collected to the driver and no join is needed.
    """
    stops = (
        t.pit_stops.filter(F.col("milliseconds").isNotNull())
        .distinct()
        .select("raceId", "driverId", "stop", "lap", "milliseconds")
    )
    kth = stops.select("milliseconds").orderBy("milliseconds").limit(k).agg(F.max("milliseconds"))
    return stops.filter(F.col("milliseconds") <= kth.scalar()).orderBy(
        "milliseconds", "raceId", "driverId", "stop"
    )


FASTEST_PIT_STOPS_SQL = """
WITH s AS (SELECT DISTINCT * FROM pit_stops WHERE milliseconds IS NOT NULL)
SELECT raceId, driverId, stop, lap, milliseconds FROM s
WHERE milliseconds <= (SELECT MAX(milliseconds) FROM (SELECT milliseconds FROM s ORDER BY milliseconds LIMIT 10))
ORDER BY milliseconds, raceId, driverId, stop
"""


def approx_lap_time_quantiles(t, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th-percentile lap time per circuit over its
    whole history, with the exact count of distinct laps.

    Laps take their circuit from a join with races, are reduced once per lap
    key, and each circuit keeps a fixed-size quantile sketch per map task, so
    a circuit holding a third of all laps still merges sketches, not rows.
    """
    laps = t.lap_times.select(*LAP_KEY, "milliseconds").join(t.races.select("raceId", "circuitId"), "raceId")
    distinct = laps.dropDuplicates(LAP_KEY)
    return distinct.groupBy("circuitId").agg(
        F.count(F.lit(1)).alias("laps"),
        F.percentile_approx("milliseconds", [0.5, 0.9], accuracy).alias("q"),
    ).select(
        "circuitId",
        "laps",
        F.col("q")[0].cast("bigint").alias("p50_ms"),
        F.col("q")[1].cast("bigint").alias("p90_ms"),
    )


def position_changes(t) -> DataFrame:
    """Per race and driver: running position after the first and the last
    recorded lap, and places gained and lost on track between consecutive
    recorded laps.

    Laps are reduced once per lap key, then each driver's laps in one race
    are ordered in a window keyed by (race, driver), which holds at most one
    race distance of laps; laps without a position are left out.
    """
    laps = distinct_laps(t.lap_times.filter(F.col("position").isNotNull()), "position")
    order = Window.partitionBy("raceId", "driverId").orderBy("lap")
    moves = laps.withColumn("change", F.lag("position").over(order) - F.col("position"))
    return moves.groupBy("raceId", "driverId").agg(
        F.count(F.lit(1)).alias("laps"),
        F.min_by("position", "lap").alias("first_position"),
        F.max_by("position", "lap").alias("last_position"),
        F.coalesce(F.sum(F.greatest(F.col("change"), F.lit(0))), F.lit(0)).cast("bigint").alias("places_gained"),
        F.coalesce(F.sum(F.greatest(-F.col("change"), F.lit(0))), F.lit(0)).cast("bigint").alias("places_lost"),
    )


POSITION_CHANGES_SQL = """
WITH l AS (SELECT DISTINCT raceId, driverId, lap, position FROM lap_times WHERE position IS NOT NULL),
     m AS (SELECT *, LAG(position) OVER (PARTITION BY raceId, driverId ORDER BY lap) - position AS change FROM l)
SELECT raceId, driverId, COUNT(*) AS laps, arg_min(position, lap) AS first_position,
       arg_max(position, lap) AS last_position,
       coalesce(SUM(greatest(change, 0)), 0) AS places_gained,
       coalesce(SUM(greatest(-change, 0)), 0) AS places_lost
FROM m GROUP BY raceId, driverId
"""


def gap_to_leader(t) -> DataFrame:
    """For every lap of every driver: cumulative race time after that lap
    and the gap to the fastest cumulative time on the same lap of the race.

    Laps are reduced once per lap key; the running sum is a window keyed by
    (race, driver) and ordered by lap. After a lap that is missing or has no
    time, a driver's race time is unknown: it is null, and doesn't count for the leader;
    the leader's time per (race, lap) is a partial aggregate joined back on
    (race, lap), so no window spans a whole race.
    """
    laps = distinct_laps(t.lap_times, "milliseconds")
    so_far = Window.partitionBy("raceId", "driverId").orderBy("lap").rowsBetween(Window.unboundedPreceding, 0)
    running = laps.withColumn("elapsed_ms", F.when(F.count("milliseconds").over(so_far) == F.col("lap"), F.sum("milliseconds").over(so_far)))
    leader = running.groupBy("raceId", "lap").agg(F.min("elapsed_ms").alias("leader_ms"))
    return running.join(leader, ["raceId", "lap"]).select(
        "raceId",
        "driverId",
        "lap",
        "elapsed_ms",
        (F.col("elapsed_ms") - F.col("leader_ms")).alias("gap_ms"),
    )


GAP_TO_LEADER_SQL = """
WITH l AS (SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times),
     r AS (SELECT raceId, driverId, lap,
                  CASE WHEN COUNT(milliseconds) OVER w = lap THEN SUM(milliseconds) OVER w END AS elapsed_ms
           FROM l WINDOW w AS (PARTITION BY raceId, driverId ORDER BY lap ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT r.raceId, r.driverId, r.lap, r.elapsed_ms, r.elapsed_ms - m.leader_ms AS gap_ms
FROM r JOIN (SELECT raceId, lap, MIN(elapsed_ms) AS leader_ms FROM r GROUP BY raceId, lap) m
  ON m.raceId = r.raceId AND m.lap = r.lap
"""


def lap_time_consistency(t) -> DataFrame:
    """Per race and driver: how even the lap times were over the laps not
    disturbed by a pit stop.

    A stop's in-lap (the lap it is recorded on) and out-lap (the next one)
    are left out; every other timed lap counts once per lap key. Returned:
    laps counted, mean, sample deviation (null for a single lap), spread
    (slowest minus fastest) and the deviation relative to the mean.

    A driver's stop laps in a race become one short list, so copies, the join and the
    final aggregate all go by (race, driver), and the laps are shuffled once.
    """
    stops = t.pit_stops.filter(F.col("lap").isNotNull()).groupBy("raceId", "driverId").agg(F.collect_set("lap").alias("stops"))
    laps = distinct_laps(t.lap_times.filter(F.col("milliseconds").isNotNull()), "milliseconds")
    stopped = F.array_contains("stops", F.col("lap")) | F.array_contains("stops", F.col("lap") - 1)
    clean = laps.join(stops, ["raceId", "driverId"], "left").filter(~F.coalesce(stopped, F.lit(False)))
    return (
        clean.groupBy("raceId", "driverId")
        .agg(
            F.count(F.lit(1)).alias("laps"),
            F.avg("milliseconds").alias("mean_ms"),
            F.stddev_samp("milliseconds").alias("stddev_ms"),
            (F.max("milliseconds") - F.min("milliseconds")).alias("spread_ms"),
        )
        .withColumn("relative_stddev", F.col("stddev_ms") / F.col("mean_ms"))
    )


LAP_TIME_CONSISTENCY_SQL = """
WITH stop_laps AS (
       SELECT DISTINCT raceId, driverId, lap FROM pit_stops WHERE lap IS NOT NULL
       UNION
       SELECT DISTINCT raceId, driverId, lap + 1 FROM pit_stops WHERE lap IS NOT NULL),
     l AS (SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times WHERE milliseconds IS NOT NULL)
SELECT raceId, driverId, COUNT(*) AS laps, AVG(milliseconds) AS mean_ms,
       STDDEV_SAMP(milliseconds) AS stddev_ms, MAX(milliseconds) - MIN(milliseconds) AS spread_ms,
       STDDEV_SAMP(milliseconds) / AVG(milliseconds) AS relative_stddev
FROM l
WHERE NOT EXISTS (SELECT 1 FROM stop_laps s WHERE s.raceId = l.raceId AND s.driverId = l.driverId AND s.lap = l.lap)
GROUP BY raceId, driverId
"""


def qualifying_gap_to_pole(t) -> DataFrame:
    """Per qualifying entry with a valid session time: its best time over
    the three sessions, the race's pole time and the gap to it, in milliseconds and as a
    percentage of the pole time. The pole time is that of the entry in first place, from
    its last session with a valid time; it may be slower than an earlier session's best.
    Without such an entry, pole time and gap are null.

    Session times are clock texts (``1:25.747``); anything else counts as
    no time. The pole time is a partial aggregate per race (one row per
    race), joined back on the race.
    """
    best = F.least(clock_ms("q1"), clock_ms("q2"), clock_ms("q3"))
    decisive = F.coalesce(clock_ms("q3"), clock_ms("q2"), clock_ms("q1"))
    entries = t.qualifying.select("qualifyId", "raceId", "driverId", best.alias("best_ms")).filter(
        F.col("best_ms").isNotNull()
    )
    poles = t.qualifying.filter(F.col("position") == 1).groupBy("raceId").agg(F.min(decisive).alias("pole_ms"))
    return entries.join(poles, "raceId", "left").select(
        "qualifyId",
        "raceId",
        "driverId",
        "best_ms",
        "pole_ms",
        (F.col("best_ms") - F.col("pole_ms")).alias("gap_ms"),
        (F.lit(100.0) * (F.col("best_ms") - F.col("pole_ms")) / F.col("pole_ms")).alias("gap_pct"),
    )


QUALIFYING_GAP_TO_POLE_SQL = f"""
WITH e AS (SELECT qualifyId, raceId, driverId,
                  least({sql_clock_ms('q1')}, {sql_clock_ms('q2')}, {sql_clock_ms('q3')}) AS best_ms
           FROM qualifying),
     e2 AS (SELECT * FROM e WHERE best_ms IS NOT NULL),
     p AS (SELECT raceId, MIN(coalesce({sql_clock_ms('q3')}, {sql_clock_ms('q2')}, {sql_clock_ms('q1')})) AS pole_ms
           FROM qualifying WHERE position = 1 GROUP BY raceId)
SELECT e2.qualifyId, e2.raceId, e2.driverId, e2.best_ms, p.pole_ms, e2.best_ms - p.pole_ms AS gap_ms,
       100.0 * (e2.best_ms - p.pole_ms) / p.pole_ms AS gap_pct
FROM e2 LEFT JOIN p ON p.raceId = e2.raceId
"""


def circuit_lap_records(t) -> DataFrame:
    """The fastest lap ever recorded at each circuit, with its race, season,
    driver and lap (ties give several rows).

    Built on the per-race fastest laps (about one row per race), so the lap
    table is only reduced by a partial minimum per race; the circuit records
    are then picked from those few rows.
    """
    per_race = fastest_lap_per_race(t).join(t.races.select("raceId", "circuitId", "year"), "raceId")
    best = per_race.groupBy("circuitId").agg(F.min("milliseconds").alias("milliseconds"))
    return per_race.join(best, ["circuitId", "milliseconds"]).select(
        "circuitId", "raceId", "year", "driverId", "lap", "milliseconds"
    )


CIRCUIT_LAP_RECORDS_SQL = """
WITH l AS (SELECT DISTINCT l.raceId, l.driverId, l.lap, l.milliseconds, r.circuitId, r.year
           FROM lap_times l JOIN races r ON r.raceId = l.raceId
           WHERE l.milliseconds IS NOT NULL),
     b AS (SELECT circuitId, MIN(milliseconds) AS best FROM l GROUP BY circuitId)
SELECT l.circuitId, l.raceId, l.year, l.driverId, l.lap, l.milliseconds
FROM l JOIN b ON b.circuitId = l.circuitId AND b.best = l.milliseconds
"""


def pit_stop_strategy(t) -> DataFrame:
    """Per race and number of stops: how many drivers made that many pit
    stops (distinct stop numbers per driver). Drivers with a result but no stop
    count as 0 stops in races whose stops were recorded."""
    per_driver = (
        t.pit_stops.select("raceId", "driverId", "stop")
        .groupBy("raceId", "driverId")
        .agg(F.count_distinct("stop").alias("stops"))
    )
    recorded = per_driver.select("raceId").distinct()
    raced = t.results.select("raceId", "driverId").distinct().join(recorded, "raceId", "left_semi")
    stopped = raced.join(per_driver, ["raceId", "driverId"], "full").withColumn("stops", F.coalesce("stops", F.lit(0).cast("long")))
    return stopped.groupBy("raceId", "stops").agg(F.count(F.lit(1)).alias("drivers"))


PIT_STOP_STRATEGY_SQL = """
SELECT raceId, stops, COUNT(*) AS drivers
FROM (SELECT raceId, driverId, COUNT(DISTINCT stop) AS stops
      FROM (SELECT raceId, driverId, stop FROM pit_stops
            UNION ALL
            SELECT raceId, driverId, NULL FROM results WHERE raceId IN (SELECT raceId FROM pit_stops))
      GROUP BY raceId, driverId)
GROUP BY raceId, stops
"""


def neutralised_laps(t, slower: int = 6, than: int = 5) -> DataFrame:
    """Laps on which the whole field was slowed, as behind a safety car.

    A lap's pace is the median time of the drivers timed on it, the race's pace
    the median over its laps. A lap counts when its pace is at least
    ``slower / than`` times the race's, so one driver's pit stop never does. The
    largest table is shuffled by lap; the window sees one row for each lap of a
    race.
    """
    laps = distinct_laps(t.lap_times.filter(F.col("milliseconds").isNotNull()), "milliseconds", by=["raceId", "lap"])
    paces = laps.groupBy("raceId", "lap").agg(F.count(F.lit(1)).alias("drivers"), F.median("milliseconds").alias("lap_pace"))
    raced = paces.withColumn("race_pace", F.median("lap_pace").over(Window.partitionBy("raceId")))
    return raced.filter(F.col("lap_pace") * than >= F.col("race_pace") * slower).select(
        "raceId", "lap", "drivers", "lap_pace", "race_pace"
    )
