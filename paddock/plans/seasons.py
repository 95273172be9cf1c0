"""Questions about series seasons: standings, champions, streaks, team-mates
and predicted finishes.

Several series race in the same year, so a season here is the races of one
series in one year. A season has a few dozen races and drivers, which bounds
every window and every pairing below, however many seasons there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.names import full_name
from paddock.functions.numbers import is_number_win
from paddock.operators.dedup import distinct_results
from paddock.session import settled

SEASON = ["seriesId", "year"]

# Share of a driver's rating that passes on to those who beat them.
PASSED_ON = 0.85
# Rating steps computed by one Spark job.
STEPS = 5


def season_races(t) -> DataFrame:
    """``raceId, seriesId, year, round`` of every race that belongs to a series."""
    return t.races.select("raceId", "year", "round").join(t.race_series.select("raceId", "seriesId"), "raceId")


def standings_check(t) -> DataFrame:
    """Races and drivers whose published points differ from the sum of their
    results in the season so far by more than 0.001.

    Every driver of a season meets every race of it, so a driver missing from
    the published standings is found too. Races without any published standings
    are summed but not checked. Missing points count as 0.
    """
    races = season_races(t)
    scored = distinct_results(t.results, "raceId", "driverId", "points").groupBy("raceId", "driverId").agg(
        F.coalesce(F.sum("points"), F.lit(0.0)).alias("scored")
    )
    published = t.driver_standings.select(
        "raceId", "driverId", F.coalesce("points", F.lit(0.0)).alias("published")
    ).distinct()
    seen = scored.select("raceId", "driverId").union(published.select("raceId", "driverId"))
    drivers = seen.join(races, "raceId").select(*SEASON, "driverId").distinct()
    so_far = Window.partitionBy(*SEASON, "driverId").orderBy("round").rangeBetween(Window.unboundedPreceding, 0)
    totals = (
        drivers.join(races, SEASON)
        .join(scored, ["raceId", "driverId"], "left")
        .withColumn("recomputed_points", F.coalesce(F.sum("scored").over(so_far), F.lit(0.0)))
    )
    checked = totals.join(published.select("raceId").distinct(), "raceId", "left_semi")
    both = checked.join(published, ["raceId", "driverId"], "left").withColumn(
        "published_points", F.coalesce("published", F.lit(0.0))
    )
    return both.filter(F.abs(F.col("published_points") - F.col("recomputed_points")) > 0.001).select(
        "raceId", "seriesId", "year", "driverId", "published_points", "recomputed_points"
    )


def _champions(races: DataFrame, standings: DataFrame, row_id: str, holder: str, title: str) -> DataFrame:
    rows = standings.select(row_id, "raceId", F.col(holder).alias("id"), "position", "points", "wins").distinct()
    held = races.join(rows.select("raceId").distinct(), "raceId")
    last = held.groupBy(*SEASON).agg(F.max(F.struct("round", "raceId")).alias("last"))
    final = rows.join(last.select(*SEASON, F.col("last.raceId").alias("raceId")), "raceId")
    first = final.filter("position = 1").select(*SEASON, "id", "points", "wins").distinct()
    others = final.select(*SEASON, F.col("id").alias("other"), F.col("points").alias("other_points"))
    return (
        first.join(others, SEASON)
        .groupBy(*SEASON, "id", "points", "wins")
        .agg(F.max(F.when(F.col("other") != F.col("id"), F.col("other_points"))).alias("next_best"))
        .select(*SEASON, F.lit(title).alias("title"), "id", "points", "wins", (F.col("points") - F.col("next_best")).alias("lead"))
    )


def season_champions(t) -> DataFrame:
    """Driver and constructor champions of every season, with their lead over
    the next best in the season's last published standings. Ties give several
    champions; a season whose last standings have no first place gives none."""
    races = season_races(t)
    drivers = _champions(races, t.driver_standings, "driverStandingsId", "driverId", "driver").join(
        t.drivers.select(F.col("driverId").alias("id"), full_name().alias("name")), "id", "left"
    )
    teams = _champions(races, t.constructor_standings, "constructorStandingsId", "constructorId", "constructor").join(
        t.constructors.select(F.col("constructorId").alias("id"), "name"), "id", "left"
    )
    return drivers.unionByName(teams).select(*SEASON, "title", "id", "name", "points", "wins", "lead")


def winning_streaks(t) -> DataFrame:
    """Each driver's longest run of race wins in a series, across seasons.

    Races a driver missed don't end a run. Wins between the same two losses form
    a run; of equally long runs the earliest counts.
    """
    entries = t.results.select("raceId", "driverId", is_number_win("position").alias("won"))
    entries = entries.groupBy("raceId", "driverId").agg(F.max("won").alias("won"))
    order = ["year", "round", "raceId"]
    career = Window.partitionBy("seriesId", "driverId").orderBy(*order)
    numbered = entries.join(season_races(t), "raceId").withColumn("losses", F.count_if(~F.col("won")).over(career))
    runs = numbered.filter("won").groupBy("seriesId", "driverId", "losses").agg(
        F.count(F.lit(1)).alias("streak"), F.min(F.struct(*order)).alias("first"), F.max(F.struct(*order)).alias("last")
    )
    best = runs.groupBy("seriesId", "driverId").agg(
        F.max(F.struct("streak", (-F.col("losses")).alias("earliest"), "first", "last")).alias("best")
    )
    return best.select(
        "seriesId",
        "driverId",
        "best.streak",
        F.col("best.first.raceId").alias("first_race"),
        F.col("best.last.raceId").alias("last_race"),
    )


# -- ratings from duels between team-mates -------------------------------------------


def teammate_duels(t) -> DataFrame:
    """``winner, loser, duels``: how often one driver finished ahead of another in
    the same team and race. Pairs form only inside one team's entries in one
    race. A driver's best place for the team counts; equal places are no duel."""
    places = t.results.groupBy("raceId", "constructorId", "driverId").agg(F.min("positionOrder").alias("place"))
    ahead = places.select("raceId", "constructorId", F.col("driverId").alias("winner"), F.col("place").alias("won_place"))
    behind = places.select("raceId", "constructorId", F.col("driverId").alias("loser"), F.col("place").alias("lost_place"))
    pairs = ahead.join(behind, ["raceId", "constructorId"]).filter("won_place < lost_place")
    return pairs.groupBy("winner", "loser").agg(F.count(F.lit(1)).alias("duels"))


def teammate_ranking(t, tolerance: float = 0.001) -> DataFrame:
    """Rate drivers by whom they beat in the same team, so the car doesn't count.

    A rating is a base share plus 85% of what beaten team-mates pass on: each
    driver's rating is split over those who beat them, by duels lost. Drivers who
    never lost pass theirs on to all alike, which scales all ratings by one factor,
    so it is left out of the steps and settled by making the ratings sum to 1.
    Each step shrinks what is still missing to 85% at most; steps end once several
    of them together change no rating by more than ``tolerance``.
    """
    duels = settled(teammate_duels(t), "duels")
    sides = duels.select(F.col("winner").alias("driverId"), "duels", F.col("duels").alias("won")).union(
        duels.select("loser", "duels", F.lit(0).cast("long"))
    )
    drivers = settled(sides.groupBy("driverId").agg(F.sum("duels").alias("duels"), F.sum("won").alias("won")), "duellists")
    lost = drivers.select(F.col("driverId").alias("loser"), (F.col("duels") - F.col("won")).alias("lost"))
    shares = settled(
        duels.join(lost, "loser").select("winner", "loser", (F.col("duels") / F.col("lost") * PASSED_ON).alias("share")), "shares"
    )
    base = drivers.select("driverId", F.lit(1.0).alias("rating"))
    ratings, change = base, 1.0
    while change > tolerance:
        after = ratings
        for _ in range(STEPS):
            passed = shares.join(after.withColumnRenamed("driverId", "loser"), "loser").select(
                F.col("winner").alias("driverId"), (F.col("rating") * F.col("share")).alias("rating")
            )
            after = base.union(passed).groupBy("driverId").agg(F.sum("rating").alias("rating"))
        after = settled(after, "ratings")
        moved = after.join(ratings.withColumnRenamed("rating", "before"), "driverId")
        change = moved.agg(F.max(F.abs(F.col("rating") - F.col("before")) / F.col("rating"))).first()[0] or 0.0
        ratings = after
    total = ratings.agg(F.sum("rating")).first()[0] or 1.0
    return drivers.join(ratings, "driverId").select("driverId", "duels", "won", (F.col("rating") / total).alias("score"))


# -- predicted finishes --------------------------------------------------------------

# Entries at the middle of the field that a driver's or team's record starts with.
PRIOR_ENTRIES = 3.0


def _share_of_field(order: Column) -> Column:
    """An entry's place in its race by ``order``, from near 0 (first) to near 1."""
    race = Window.partitionBy("raceId")
    return (F.rank().over(race.orderBy(order)) - 0.5) / F.count(F.lit(1)).over(race)


def _record(known: DataFrame, who: str) -> DataFrame:
    return known.groupBy(who).agg(F.sum("finish").alias(f"{who}_sum"), F.count("finish").alias(f"{who}_n"))


def _with_features(entries: DataFrame, records: list[tuple[str, DataFrame]]) -> DataFrame:
    """Add each entry's mean past finish by driver and by team. An entry that was
    learned from is taken out of its own record."""
    own = F.coalesce("finish", F.lit(0.0))
    counted = F.col("finish").isNotNull().cast("int")
    for who, record in records:
        total = F.coalesce(f"{who}_sum", F.lit(0.0)) - own + PRIOR_ENTRIES / 2
        number = F.coalesce(f"{who}_n", F.lit(0)) - counted + PRIOR_ENTRIES
        entries = entries.join(record, who, "left").withColumn(f"{who}_form", total / number)
    return entries


def predict_finishing_order(t, year: int = 2024) -> DataFrame:
    """Predict the finishing order of one year's races from all other years.

    A linear model of the starting place and of the past finishes of driver and
    team is fitted by least squares; Spark sums the products, so only a small
    matrix reaches the driver process. Of the predicted year only what is known
    at the start is read.
    """
    races = t.races.select("raceId", "year")
    known_at_start = ["resultId", "raceId", "driverId", "constructorId", "grid"]
    # A start from the pit lane (grid 0) or from an unknown place is behind all others.
    start = _share_of_field(F.when(F.col("grid") > 0, F.col("grid")).otherwise(F.lit(2**31 - 1)))
    past = distinct_results(t.results, *known_at_start, "positionOrder").join(races.filter(F.col("year") != year), "raceId")
    past = past.withColumn("finish", _share_of_field(F.col("positionOrder"))).withColumn("start", start)
    ahead = distinct_results(t.results, *known_at_start).join(races.filter(F.col("year") == year), "raceId")
    ahead = ahead.withColumn("finish", F.lit(None).cast("double")).withColumn("start", start)

    records = [(who, _record(past, who)) for who in ("driverId", "constructorId")]
    inputs = [F.lit(1.0), F.col("start"), F.col("driverId_form"), F.col("constructorId_form")]
    columns = [*inputs, F.col("finish")]
    products = _with_features(past, records).agg(*[F.coalesce(F.sum(a * b), F.lit(0.0)) for a in inputs for b in columns]).first()
    table = np.array(products, dtype=float).reshape(len(inputs), len(columns))
    weights = np.linalg.lstsq(table[:, :-1], table[:, -1], rcond=None)[0]

    expected = sum((c * float(w) for c, w in zip(inputs, weights)), F.lit(0.0))
    field = Window.partitionBy("raceId").orderBy("expected", "start", "resultId")
    return _with_features(ahead, records).withColumn("expected", expected).select(
        "resultId", "raceId", "driverId", F.row_number().over(field).alias("predicted_order")
    )
