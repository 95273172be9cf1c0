"""Where races are held: the nearest other circuits, and seasons that travel less."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import settled

EARTH_KM = 6371.0
# Kilometres that a change of the calendar must save to be made.
LEAST_SAVED = 0.5


def _located(circuits: DataFrame) -> DataFrame:
    """Circuits with both coordinates."""
    return circuits.filter("lat IS NOT NULL AND lng IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lng)")


def great_circle_km(lat: Column, lng: Column, other_lat: Column, other_lng: Column) -> Column:
    """Kilometres between two places, by the haversine formula."""
    up, along = F.sin(F.radians(other_lat - lat) / 2), F.sin(F.radians(other_lng - lng) / 2)
    part = up * up + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * along * along
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def nearest_circuits(t, k: int = 3) -> DataFrame:
    """The ``k`` nearest other circuits of each circuit.

    Circuits are points on a unit sphere in a grid of cubes. A circuit looks into its own
    and the adjacent cubes; what lies within a cube's width is then complete. Those that
    find fewer than ``k`` look again in a grid twice as wide. No date line or pole is in
    the way, and no circuit is compared with all others while cubes hold few.
    """
    lat, lng = F.radians("lat"), F.radians("lng")
    points = _located(t.circuits).dropDuplicates(["circuitId"]).select(
        "circuitId", "lat", "lng", (F.cos(lat) * F.cos(lng)).alias("x"), (F.cos(lat) * F.sin(lng)).alias("y"), F.sin(lat).alias("z")
    )
    points = settled(points, "circuit_points")
    n = points.count()
    width, waiting, done = min(2.0, math.sqrt(4 * math.pi * (k + 1) / max(n, 1))), points, []
    while True:
        last = width >= 2  # a cube's width then spans the sphere

        def cube(axis: str, step: Column | int = 0) -> Column:
            return (F.floor(F.col(axis) / width) + step).cast("long").alias(f"c{axis}")

        others = points.select(*[F.col(c).alias(f"o{c}") for c in points.columns], *map(cube, "xyz"))
        steps = F.array(*[F.lit(s) for s in (-1, 0, 1)])
        asked = waiting
        for axis in "xyz":
            asked = asked.withColumn(f"s{axis}", F.explode(steps)).withColumn(f"c{axis}", cube(axis, F.col(f"s{axis}")))
        met = asked.join(others, ["cx", "cy", "cz"]).filter("circuitId != ocircuitId")
        chord = F.sqrt(F.pow(F.col("x") - F.col("ox"), 2) + F.pow(F.col("y") - F.col("oy"), 2) + F.pow(F.col("z") - F.col("oz"), 2))
        near = met if last else met.filter(chord <= width * (1 - 1e-9))
        near = near.select("circuitId", F.col("ocircuitId").alias("other_id"), great_circle_km(F.col("lat"), F.col("lng"), F.col("olat"), F.col("olng")).alias("km"))
        place = F.row_number().over(Window.partitionBy("circuitId").orderBy("km", "other_id"))
        best = settled(near.withColumn("place", place).filter(F.col("place") <= k), "near_circuits")
        if last:
            done.append(best)
            break
        full = best.filter(F.col("place") == k).select("circuitId")
        done.append(best.join(full, "circuitId", "left_semi"))
        waiting, width = settled(waiting.join(full, "circuitId", "left_anti"), "waiting_circuits"), width * 2
        if waiting.isEmpty():
            break
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result.select("circuitId", "place", "other_id", "km")


def shorter_tour(km: np.ndarray) -> list[int]:
    """An order of places that starts at the first and can't be shortened by moving one
    place or by turning a stretch around. It starts from the given order, so it is never
    longer. ``km`` holds all distances."""
    n = len(km)
    order = np.arange(n)
    # A last stop at no distance from anywhere lets the end of the journey move freely.
    far = np.pad(km, (0, 1))

    def turned(start: int, stop: int) -> np.ndarray:
        return np.concatenate((order[:start], order[start:stop][::-1], order[stop:]))

    def moved(start: int, to: int) -> np.ndarray:
        return np.insert(np.delete(order, start), to, order[start])

    while n > 2:
        tour = np.append(order, n)
        ahead = far[tour[:-1], tour[1:]]
        best, change = -LEAST_SAVED, None
        for i in range(1, n):
            # Turn places i to j around.
            j = np.arange(i + 1, n)
            gain = far[tour[i - 1], tour[j]] + far[tour[i], tour[j + 1]] - ahead[i - 1] - ahead[j]
            if len(j) and gain.min() < best:
                best, change = gain.min(), turned(i, int(j[gain.argmin()]) + 1)
            # Move place i between two others.
            rest = np.delete(tour, i)
            closed = far[tour[i - 1], tour[i + 1]] - ahead[i - 1] - ahead[i]
            gain = closed + far[rest[:-1], tour[i]] + far[tour[i], rest[1:]] - far[rest[:-1], rest[1:]]
            if gain.min() < best:
                best, change = gain.min(), moved(i, int(gain.argmin()) + 1)
        if change is None:
            break
        order = change
    return order.tolist()


def _reordered(races: pd.DataFrame) -> pd.DataFrame:
    races = races.sort_values(["round", "raceId"]).reset_index(drop=True)
    lat, lng = np.radians(races["lat"].to_numpy()), np.radians(races["lng"].to_numpy())
    up, along = np.sin((lat[:, None] - lat) / 2), np.sin((lng[:, None] - lng) / 2)
    km = 2 * EARTH_KM * np.arcsin(np.sqrt(np.minimum(up**2 + np.cos(lat)[:, None] * np.cos(lat) * along**2, 1)))
    order = np.array(shorter_tour(km))
    races["old_place"] = np.arange(1, len(races) + 1)
    races["old_km"] = np.concatenate(([0.0], km[np.arange(len(km) - 1), np.arange(1, len(km))]))
    races.loc[order, "new_place"] = np.arange(1, len(races) + 1)
    races.loc[order, "new_km"] = np.concatenate(([0.0], km[order[:-1], order[1:]]))
    return races[["seriesId", "year", "raceId", "old_place", "old_km", "new_place", "new_km"]]


def shorter_calendar(t) -> DataFrame:
    """How far each season travels between its races, and an order that travels less.

    The opening race stays first. A group holds one season of one series, a few dozen
    races. Races at unknown places are left out.
    """
    places = _located(t.circuits).select("circuitId", "lat", "lng")
    races = t.races.select("raceId", "year", "round", "circuitId").join(places, "circuitId").join(t.race_series.select("raceId", "seriesId"), "raceId")
    schema = "seriesId long, year int, raceId long, old_place int, old_km double, new_place int, new_km double"
    return races.groupBy("seriesId", "year").applyInPandas(_reordered, schema)
