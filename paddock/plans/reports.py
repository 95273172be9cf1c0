"""Reports for readers: points with subtotals, race pages, and title odds."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.dates import to_date_strict
from paddock.functions.names import full_name
from paddock.functions.numbers import number_int
from paddock.operators.dedup import distinct_results
from paddock.sources.records import write_records

# Endings of a season that are played through after each race. A chance is then within
# 0.02 of the exact one, at four standard deviations.
ENDINGS = 10_000


def points_with_subtotals(t) -> DataFrame:
    """Points, entries and different drivers by season, country and team, with subtotals
    for countries and seasons and a grand total, from one pass over the results.

    ``level`` tells subtotals from groups whose country is unknown.
    """
    country = t.circuits.select("circuitId", "country").dropDuplicates(["circuitId"])
    races = t.races.select("raceId", F.col("year").alias("season"), "circuitId").join(country, "circuitId", "left")
    rows = distinct_results(t.results, "raceId", "driverId", "constructorId", "points").join(races, "raceId")
    # One row per driver and team first, so that little is repeated for the four levels.
    groups = ["season", "country", "constructorId"]
    sums = rows.groupBy(*groups, "driverId").agg(F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"), F.count(F.lit(1)).alias("entries"))
    season, nation, team = map(F.col, groups)
    levels = sums.groupingSets([[season, nation, team], [season, nation], [season], []], season, nation, team)
    level = F.when(F.grouping("constructorId") == 0, "team").when(F.grouping("country") == 0, "country").when(F.grouping("season") == 0, "season")
    return levels.agg(
        level.alias("level"), F.sum("points").alias("points"), F.sum("entries").alias("entries"), F.count_distinct("driverId").alias("drivers")
    ).select(F.coalesce("level", F.lit("total")).alias("level"), *groups, "points", "entries", "drivers")


def race_documents(t) -> DataFrame:
    """One record for each race with its circuit and all results, in finishing order.

    Names are joined to the results first; a record then gathers one race's field.
    """
    stops = t.pit_stops.groupBy("raceId", "driverId").agg(F.count_distinct("stop").alias("stops"))
    drivers = t.drivers.select("driverId", full_name().alias("driver")).dropDuplicates(["driverId"])
    teams = t.constructors.select("constructorId", F.col("name").alias("constructor")).dropDuplicates(["constructorId"])
    statuses = t.status_codes.select("statusId", "status").dropDuplicates(["statusId"])
    rows = distinct_results(t.results, "raceId", "driverId", "constructorId", "statusId", "grid", "position", "positionOrder", "points")
    rows = rows.join(stops, ["raceId", "driverId"], "left").join(drivers, "driverId", "left")
    rows = rows.join(teams, "constructorId", "left").join(statuses, "statusId", "left")
    entry = F.struct(
        "resultId", "driver", "constructor", "grid", number_int("position").alias("position"), "points", "status",
        F.coalesce("stops", F.lit(0)).cast("long").alias("stops"),
    )
    placed = F.struct("positionOrder", F.col("resultId").alias("tie"), entry.alias("entry"))
    fields = rows.groupBy("raceId").agg(F.transform(F.sort_array(F.collect_list(placed)), lambda r: r["entry"]).alias("results"))
    none = F.expr(f"CAST(array() AS {fields.schema['results'].dataType.simpleString()})")
    places = t.circuits.select("circuitId", F.struct("name", "country").alias("circuit")).dropDuplicates(["circuitId"])
    races = t.races.select("raceId", "year", "round", "name", to_date_strict("date").alias("date"), "circuitId").dropDuplicates(["raceId"])
    joined = races.join(places, "circuitId", "left").join(fields, "raceId", "left")
    return joined.select("raceId", "year", "round", "name", "date", "circuit", F.coalesce("results", none).alias("results"))


def publish_race_documents(t, folder: str) -> DataFrame:
    """Write the race records as JSON lines, missing fields included, and return them."""
    documents = race_documents(t)
    write_records(documents, folder)
    return documents


def title_chances(points: np.ndarray, seed: int) -> np.ndarray:
    """After each race, each driver's chance of ending the season on top.

    ``points`` has a row per race and a column per driver. Each race to come repeats one of
    those so far; how often each one does is drawn ``ENDINGS`` times. A shared top counts
    in shares.
    """
    draw, chances = np.random.default_rng(seed), np.zeros(points.shape)
    for raced in range(1, len(points) + 1):
        left = len(points) - raced
        repeats = draw.multinomial(left, np.full(raced, 1 / raced), ENDINGS if left and raced > 1 else 1)
        totals = points[:raced].sum(0) + repeats @ points[:raced]
        top = totals >= totals.max(1, keepdims=True) - 1e-6
        chances[raced - 1] = (top / top.sum(1, keepdims=True)).mean(0)
    return chances


def _season_odds(rows: pd.DataFrame) -> pd.DataFrame:
    table = rows.pivot_table(index=["round", "raceId"], columns="driverId", values="points", aggfunc="sum").sort_index()
    started = table.notna().cummax().to_numpy()
    points = table.fillna(0.0).to_numpy()
    chances = title_chances(points, int(rows["seriesId"].iloc[0]) * 10_000 + int(rows["year"].iloc[0]))
    race, driver = np.nonzero(started)
    return pd.DataFrame({
        "seriesId": rows["seriesId"].iloc[0], "year": rows["year"].iloc[0], "raceId": table.index.get_level_values("raceId")[race],
        "driverId": table.columns.to_numpy()[driver], "points": points.cumsum(0)[race, driver], "chance": chances[race, driver],
    })


def title_odds(t) -> DataFrame:
    """Each driver's chance of the title after every race of a season, if the races to come
    go like those so far. A group holds one season of one series."""
    races = t.races.select("raceId", "year", "round").join(t.race_series.select("raceId", "seriesId"), "raceId")
    scored = distinct_results(t.results, "raceId", "driverId", "points").groupBy("raceId", "driverId").agg(
        F.coalesce(F.sum("points"), F.lit(0.0)).alias("points")
    )
    schema = "seriesId long, year int, raceId long, driverId long, points double, chance double"
    return scored.join(races, "raceId").groupBy("seriesId", "year").applyInPandas(_season_odds, schema)
