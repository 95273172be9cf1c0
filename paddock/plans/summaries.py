"""Season and career summaries computed from race results.

All of them follow one shape: reduce results once per resultId (after
pruning to the few columns used), attach the season by joining races on
raceId, aggregate by ids, and only then attach names. Aggregating before
name joins keeps every join after the first at one row per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.dates import to_date_strict
from paddock.functions.numbers import is_number_win, number_int
from paddock.functions.rules_sql import sql_date, sql_is_win, sql_whole
from paddock.operators.dedup import distinct_results


def _seasonal_results(t) -> DataFrame:
    """One row per resultId whose race exists, with the race's year and a
    0/1 win flag by the numeric rule."""
    results = distinct_results(t.results, "raceId", "driverId", "constructorId", "points", "position")
    return results.join(t.races.select("raceId", "year"), "raceId").select(
        "resultId",
        "raceId",
        "driverId",
        "constructorId",
        "year",
        "points",
        is_number_win("position").cast("int").alias("win"),
    )


def driver_season_summary(t) -> DataFrame:
    """Per driver id and season: entries, points, wins and qualifying poles.

    Results and qualifying rows are stacked into one frame and aggregated
    once, so the two sources cost one race join and one shuffle instead of two
    aggregates and an outer join.
    """
    results = distinct_results(t.results, "raceId", "driverId", "points", "position").select(
        "raceId",
        "driverId",
        F.lit(1).alias("entry"),
        "points",
        is_number_win("position").cast("int").alias("win"),
        F.lit(0).alias("pole"),
    )
    poles = t.qualifying.select(
        "raceId",
        "driverId",
        F.lit(0).alias("entry"),
        F.lit(None).cast("double").alias("points"),
        F.lit(0).alias("win"),
        F.coalesce(F.col("position") == 1, F.lit(False)).cast("int").alias("pole"),
    )
    rows = results.unionByName(poles).join(t.races.select("raceId", "year"), "raceId")
    return rows.groupBy("driverId", "year").agg(
        F.sum("entry").cast("bigint").alias("entries"),
        F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"),
        F.sum("win").cast("bigint").alias("wins"),
        F.sum("pole").cast("bigint").alias("poles"),
    )


DRIVER_SEASON_SUMMARY_SQL = f"""
WITH r AS (
    SELECT r.driverId, ra.year, 1 AS entry, r.points,
           CASE WHEN {sql_is_win('r.position')} THEN 1 ELSE 0 END AS win, 0 AS pole
    FROM (SELECT DISTINCT * FROM results) r JOIN races ra ON ra.raceId = r.raceId
), q AS (
    SELECT q.driverId, ra.year, 0 AS entry, CAST(NULL AS DOUBLE) AS points, 0 AS win,
           CASE WHEN q.position = 1 THEN 1 ELSE 0 END AS pole
    FROM qualifying q JOIN races ra ON ra.raceId = q.raceId
)
SELECT driverId, year, SUM(entry) AS entries, coalesce(SUM(points), 0.0) AS points,
       SUM(win) AS wins, SUM(pole) AS poles
FROM (SELECT * FROM r UNION ALL SELECT * FROM q)
GROUP BY driverId, year
"""


def driver_career_summary(t) -> DataFrame:
    """Per driver id: career span, seasons raced, entries, wins and points,
    with names when the driver exists."""
    per_season = (
        _seasonal_results(t)
        .groupBy("driverId", "year")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.sum("win").alias("wins"),
            F.sum("points").alias("points"),
        )
    )
    career = per_season.groupBy("driverId").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("seasons"),
        F.sum("entries").cast("bigint").alias("entries"),
        F.sum("wins").cast("bigint").alias("wins"),
        F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"),
    )
    return career.join(t.drivers.select("driverId", "forename", "surname"), "driverId", "left").select(
        "driverId", "forename", "surname", "first_year", "last_year", "seasons", "entries", "wins", "points"
    )


DRIVER_CAREER_SUMMARY_SQL = f"""
SELECT r.driverId, d.forename, d.surname, MIN(ra.year) AS first_year, MAX(ra.year) AS last_year,
       COUNT(DISTINCT ra.year) AS seasons, COUNT(*) AS entries,
       SUM(CASE WHEN {sql_is_win('r.position')} THEN 1 ELSE 0 END) AS wins,
       coalesce(SUM(r.points), 0.0) AS points
FROM (SELECT DISTINCT * FROM results) r
JOIN races ra ON ra.raceId = r.raceId
LEFT JOIN drivers d ON d.driverId = r.driverId
GROUP BY r.driverId, d.forename, d.surname
"""


def constructor_season_points(t) -> DataFrame:
    """Per constructor id and season: entries, points and wins from results
    (not from the published standings)."""
    return (
        _seasonal_results(t)
        .groupBy("constructorId", "year")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"),
            F.sum("win").cast("bigint").alias("wins"),
        )
    )


CONSTRUCTOR_SEASON_POINTS_SQL = f"""
SELECT r.constructorId, ra.year, COUNT(*) AS entries, coalesce(SUM(r.points), 0.0) AS points,
       SUM(CASE WHEN {sql_is_win('r.position')} THEN 1 ELSE 0 END) AS wins
FROM (SELECT DISTINCT * FROM results) r JOIN races ra ON ra.raceId = r.raceId
GROUP BY r.constructorId, ra.year
"""


def retirements_by_status(t) -> DataFrame:
    """Per season and status id: results that ended that way and their share
    of the season's results.

    The season total is a window over the already aggregated rows (at most one
    per status and season), so it never sorts fact rows.
    """
    results = distinct_results(t.results, "raceId", "statusId").join(t.races.select("raceId", "year"), "raceId")
    counts = results.groupBy("year", "statusId").agg(F.count(F.lit(1)).alias("results"))
    season = Window.partitionBy("year")
    status = t.status_codes.select("statusId", "status")
    return counts.join(status, "statusId", "left").select(
        "year",
        "statusId",
        "status",
        "results",
        (F.lit(100.0) * F.col("results") / F.sum("results").over(season)).alias("share"),
    )


RETIREMENTS_BY_STATUS_SQL = """
WITH c AS (
    SELECT ra.year, r.statusId, COUNT(*) AS results
    FROM (SELECT DISTINCT * FROM results) r JOIN races ra ON ra.raceId = r.raceId
    GROUP BY ra.year, r.statusId
)
SELECT c.year, c.statusId, s.status, c.results,
       100.0 * c.results / SUM(c.results) OVER (PARTITION BY c.year) AS share
FROM c LEFT JOIN status_codes s ON s.statusId = c.statusId
"""


def circuit_winners(t) -> DataFrame:
    """For each circuit, the driver id or ids with the most wins there."""
    wins = (
        distinct_results(t.results.filter(is_number_win("position")), "raceId", "driverId")
        .join(t.races.select("raceId", "circuitId"), "raceId")
        .groupBy("circuitId", "driverId")
        .agg(F.count(F.lit(1)).alias("wins"))
    )
    best = wins.groupBy("circuitId").agg(F.max("wins").alias("wins"))
    return wins.join(best, ["circuitId", "wins"]).select("circuitId", "driverId", "wins")


CIRCUIT_WINNERS_SQL = f"""
WITH w AS (
    SELECT ra.circuitId, r.driverId, COUNT(*) AS wins
    FROM (SELECT DISTINCT * FROM results) r JOIN races ra ON ra.raceId = r.raceId
    WHERE {sql_is_win('r.position')}
    GROUP BY ra.circuitId, r.driverId
)
SELECT circuitId, driverId, wins FROM w
WHERE wins = (SELECT MAX(wins) FROM w w2 WHERE w2.circuitId = w.circuitId)
"""


def grid_vs_finish(t) -> DataFrame:
    """Places gained (positive) or lost per classified result that started
    from the grid (grid 0 is a pit-lane start)."""
    classified = t.results.select(
        "resultId", "raceId", "driverId", "grid", number_int("position").alias("position")
    ).filter((F.col("grid") > 0) & F.col("position").isNotNull())
    return classified.dropDuplicates(["resultId"]).select(
        "resultId",
        "raceId",
        "driverId",
        "grid",
        "position",
        (F.col("grid") - F.col("position")).cast("int").alias("gained"),
    )


GRID_VS_FINISH_SQL = f"""
SELECT resultId, raceId, driverId, grid, {sql_whole('position')} AS position,
       CAST(grid - {sql_whole('position')} AS INTEGER) AS gained
FROM (SELECT DISTINCT * FROM results)
WHERE grid > 0 AND {sql_whole('position')} IS NOT NULL
"""


def approx_distinct_drivers_per_season(t, relative_error: float = 0.01) -> DataFrame:
    """Estimated number of distinct drivers per season (HyperLogLog++).

    Each map task keeps one fixed-size sketch per season, so the estimate
    costs one small shuffle whatever the number of results. At the default
    1% relative standard deviation, a 10% miss is a ten-sigma event.
    """
    return (
        t.results.select("raceId", "driverId")
        .join(t.races.select("raceId", "year"), "raceId")
        .groupBy("year")
        .agg(F.approx_count_distinct("driverId", relative_error).alias("drivers"))
    )


def season_calendar(t) -> DataFrame:
    """Per season: races held, highest round, first and last race date (by
    the date rule; unparseable dates are skipped) and distinct circuits."""
    races = t.races.select("year", "round", "circuitId", to_date_strict("date").alias("date"))
    return races.groupBy("year").agg(
        F.count(F.lit(1)).alias("races"),
        F.max("round").alias("rounds"),
        F.min("date").alias("first_race"),
        F.max("date").alias("last_race"),
        F.count_distinct("circuitId").alias("circuits"),
    )


SEASON_CALENDAR_SQL = f"""
SELECT year, COUNT(*) AS races, MAX(round) AS rounds, MIN({sql_date('date')}) AS first_race,
       MAX({sql_date('date')}) AS last_race, COUNT(DISTINCT circuitId) AS circuits
FROM races GROUP BY year
"""


def pole_conversion(t) -> DataFrame:
    """Per driver id with at least one pole: races started from pole, how
    many of those the driver won, and the share converted.

    A race starts from pole where one of the driver's results has grid slot 1; it is won
    from there if such a result is first by the numeric rule. Qualifying places don't
    count, since penalties move drivers on the grid. Repeated rows collapse into one row
    per race and driver.
    """
    started = t.results.filter(F.col("grid") == 1).groupBy("raceId", "driverId")
    races = started.agg(F.max(is_number_win("position")).alias("won"))
    return races.groupBy("driverId").agg(
        F.count(F.lit(1)).alias("poles"),
        F.count_if("won").alias("wins_from_pole"),
    ).withColumn("conversion", F.col("wins_from_pole") / F.col("poles"))


POLE_CONVERSION_SQL = f"""
WITH p AS (SELECT raceId, driverId, bool_or(coalesce({sql_is_win('position')}, false)) AS won
           FROM results WHERE grid = 1 GROUP BY raceId, driverId)
SELECT driverId, COUNT(*) AS poles, COUNT(*) FILTER (WHERE won) AS wins_from_pole,
       COUNT(*) FILTER (WHERE won) * 1.0 / COUNT(*) AS conversion
FROM p GROUP BY driverId
"""


def hat_tricks(t) -> DataFrame:
    """Per driver with at least one: races the driver started from pole,
    won, and set the fastest lap in (fastest-lap rank 1) with that same
    result, and the first and last season it happened.

    One filter on a result's grid slot, place and fastest-lap rank leaves about one row
    per race before any shuffle. Names are attached after counting.
    """
    return _count_per_driver(t, _hat_trick_races(t), "hat_tricks")


def _hat_trick_races(t) -> DataFrame:
    """Distinct (race, driver) pairs with a result that started from grid slot 1, won, and
    set the fastest lap."""
    tricks = (F.col("grid") == 1) & is_number_win("position") & (number_int("rank") == F.lit(1))
    return t.results.filter(tricks).select("raceId", "driverId").distinct()


def _count_per_driver(t, races: DataFrame, label: str) -> DataFrame:
    """Count (race, driver) pairs per driver, with the first and last season
    and the driver's names attached after counting."""
    seasons = races.join(t.races.select("raceId", "year"), "raceId", "left")
    counted = seasons.groupBy("driverId").agg(
        F.count(F.lit(1)).alias(label), F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )
    names = t.drivers.select("driverId", "forename", "surname")
    return counted.join(names, "driverId", "left").select(
        "driverId", "forename", "surname", label, "first_year", "last_year"
    )


HAT_TRICKS_SQL = f"""
WITH d AS (SELECT DISTINCT raceId, driverId FROM results
           WHERE grid = 1 AND {sql_is_win('position')} AND {sql_whole('rank')} = 1),
     h AS (SELECT raceId, driverId FROM d)
SELECT h.driverId, dr.forename, dr.surname, COUNT(*) AS hat_tricks, MIN(r.year) AS first_year, MAX(r.year) AS last_year
FROM h LEFT JOIN races r ON r.raceId = h.raceId
LEFT JOIN drivers dr ON dr.driverId = h.driverId
GROUP BY h.driverId, dr.forename, dr.surname
"""


def grid_finish_correlation(t) -> DataFrame:
    """Per season: how closely the finishing order followed the starting
    grid, as the Pearson correlation between grid slot and finishing order
    over the season's results that started from a grid slot (grid above 0).

    Results count once per resultId; the correlation is a single partial
    aggregate per season (five running sums per task), so a season's
    results never gather in one task. It is null when a season has fewer
    than two such results or when either side never varies.
    """
    results = distinct_results(t.results, "raceId", "grid", "positionOrder").filter(
        (F.col("grid") > 0) & F.col("positionOrder").isNotNull()
    )
    seasonal = results.join(t.races.select("raceId", "year"), "raceId")
    return seasonal.groupBy("year").agg(
        F.count(F.lit(1)).alias("results"),
        F.corr(F.col("grid").cast("double"), F.col("positionOrder").cast("double")).alias("correlation"),
    ).select(
        "year",
        "results",
        F.when(F.isnan("correlation"), F.lit(None)).otherwise(F.col("correlation")).alias("correlation"),
    )


GRID_FINISH_CORRELATION_SQL = """
SELECT r.year, COUNT(*) AS results,
       CASE WHEN COUNT(*) < 2 OR var_samp(x.grid) = 0 OR var_samp(x.positionOrder) = 0 THEN NULL
            ELSE corr(x.grid, x.positionOrder) END AS correlation
FROM (SELECT DISTINCT resultId, raceId, grid, positionOrder FROM results
      WHERE grid > 0 AND positionOrder IS NOT NULL) x
JOIN races r ON r.raceId = x.raceId
GROUP BY r.year
"""


def teammate_head_to_head(t) -> DataFrame:
    """Per driver: results shared with at least one team-mate (another
    result of the same team in the same race), team-mates faced, team-mates
    finished ahead of (a larger finishing order; ties beat nobody) and the
    share of those duels won.

    No pairs are formed: windows over a team's entries in one race count the results in
    all and those further back. A driver's own other results in that race are taken off
    both counts, since nobody is their own team-mate.
    """
    results = distinct_results(t.results, "raceId", "constructorId", "driverId", "positionOrder")
    team, own = ["raceId", "constructorId"], ["raceId", "constructorId", "driverId"]

    def others(frame) -> Column:
        return F.count(F.lit(1)).over(frame(Window.partitionBy(*team))) - F.count(F.lit(1)).over(frame(Window.partitionBy(*own)))

    def behind(window):
        return window.orderBy(F.desc("positionOrder")).rangeBetween(Window.unboundedPreceding, -1)

    duels = results.select("driverId", others(lambda window: window).alias("faced"), others(behind).alias("beaten")).filter("faced > 0")
    return (
        duels.groupBy("driverId")
        .agg(
            F.count(F.lit(1)).alias("shared_results"),
            F.sum("faced").alias("teammates_faced"),
            F.sum("beaten").alias("teammates_beaten"),
        )
        .withColumn("beaten_share", F.col("teammates_beaten") / F.col("teammates_faced"))
    )


TEAMMATE_HEAD_TO_HEAD_SQL = """
WITH r AS (SELECT DISTINCT resultId, raceId, constructorId, driverId, positionOrder FROM results),
     p AS (SELECT a.resultId, a.driverId, COUNT(*) AS faced,
                  COUNT(*) FILTER (WHERE b.positionOrder > a.positionOrder) AS beaten
           FROM r a JOIN r b
             ON b.raceId = a.raceId AND b.constructorId = a.constructorId AND b.driverId <> a.driverId
           GROUP BY a.resultId, a.driverId)
SELECT driverId, COUNT(*) AS shared_results, SUM(faced) AS teammates_faced, SUM(beaten) AS teammates_beaten,
       SUM(beaten) * 1.0 / SUM(faced) AS beaten_share
FROM p GROUP BY driverId
"""


def constructor_reliability(t) -> DataFrame:
    """Per constructor id and season: entries, entries classified at the
    finish (a finishing position by the numeric rule) and the classified
    share. Results count once per resultId and only where their race
    exists; one partial aggregate per (team, season)."""
    results = distinct_results(t.results, "raceId", "constructorId", "position")
    seasonal = results.join(t.races.select("raceId", "year"), "raceId")
    return (
        seasonal.groupBy("constructorId", "year")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count(number_int("position")).alias("classified"),
        )
        .withColumn("classified_share", F.col("classified") / F.col("entries"))
    )


CONSTRUCTOR_RELIABILITY_SQL = f"""
SELECT r.constructorId, ra.year, COUNT(*) AS entries, COUNT({sql_whole('r.position')}) AS classified,
       COUNT({sql_whole('r.position')}) * 1.0 / COUNT(*) AS classified_share
FROM (SELECT DISTINCT resultId, raceId, constructorId, position FROM results) r
JOIN races ra ON ra.raceId = r.raceId
GROUP BY r.constructorId, ra.year
"""


def grand_slams(t) -> DataFrame:
    """Per driver with at least one: hat-trick races (pole, win and fastest
    lap) in which the driver also led every lap the lap timing records for
    them (running position 1 on each distinct lap, at least one lap), with
    the first and last season.

    The hat-trick pairs are at most one per race, so the lap table is
    semi-joined against them first (a broadcast of a small side, chosen at
    run time) and only those drivers' laps are reduced and counted.
    """
    slams = _hat_trick_races(t)
    laps = (
        t.lap_times.select("raceId", "driverId", "lap", "position")
        .join(slams, ["raceId", "driverId"], "left_semi")
        .distinct()
    )
    led_all = (
        laps.groupBy("raceId", "driverId")
        .agg(F.count(F.lit(1)).alias("laps"), F.count_if(F.col("position") == 1).alias("led"))
        .filter(F.col("laps") == F.col("led"))
        .select("raceId", "driverId")
    )
    return _count_per_driver(t, led_all, "grand_slams")


GRAND_SLAMS_SQL = f"""
WITH d AS (SELECT DISTINCT raceId, driverId FROM results
           WHERE grid = 1 AND {sql_is_win('position')} AND {sql_whole('rank')} = 1),
     h AS (SELECT raceId, driverId FROM d),
     l AS (SELECT DISTINCT l.raceId, l.driverId, l.lap, l.position
           FROM lap_times l JOIN h ON h.raceId = l.raceId AND h.driverId = l.driverId),
     f AS (SELECT raceId, driverId FROM l GROUP BY raceId, driverId
           HAVING COUNT(*) = COUNT(*) FILTER (WHERE position = 1))
SELECT f.driverId, dr.forename, dr.surname, COUNT(*) AS grand_slams, MIN(r.year) AS first_year, MAX(r.year) AS last_year
FROM f LEFT JOIN races r ON r.raceId = f.raceId
LEFT JOIN drivers dr ON dr.driverId = f.driverId
GROUP BY f.driverId, dr.forename, dr.surname
"""
