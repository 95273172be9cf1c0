"""The thirteen analytical questions over the raw source tables.

Each function takes a table set (``RaceData`` or ``FrameSet``) plus its
parameters and returns a lazy DataFrame; the caller picks the action.

Plan shape, shared by all of them:

* filters run first and on the narrowest projection, so Parquet scans read only
  the columns a question needs and equality filters on typed columns are pushed
  into the scan;
* fact rows are reduced once per key only after those filters (see
  ``operators.dedup``);
* facts are counted or summed by id *before* dimension names are joined, so
  every join after an aggregate touches one row per group, not per fact;
* no broadcast is forced except for the status table, a fixed reference list;
  every other join is left to adaptive execution, which broadcasts a side only
  after measuring it at run time.

Each question also has a reference SQL text (DuckDB dialect, over the raw
tables by name) that tests compare against.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.dates import to_date_strict
from paddock.functions.names import equals_ignoring_case, name_order
from paddock.functions.numbers import is_number_win, number_int
from paddock.operators.dedup import distinct_results

# Parameters the published questions are asked with.
DEFAULT_DRIVER = ("Teodric", "Vallenmor")
DEFAULT_STATUS_PATTERNS = ("%Brakes%",)
DEFAULT_YEAR_RANK = (2024, 1)
DEFAULT_TEAM = "Vantor Works"


def driver_points(t, forename: str = DEFAULT_DRIVER[0], surname: str = DEFAULT_DRIVER[1]) -> DataFrame:
    """Points per season of every driver with this name (namesakes merged)."""
    chosen = t.drivers.filter(
        equals_ignoring_case("forename", forename) & equals_ignoring_case("surname", surname)
    ).select("driverId")
    results = distinct_results(
        t.results.select("resultId", "raceId", "driverId", "points").join(chosen, "driverId", "left_semi"),
        "raceId",
        "points",
    )
    return (
        results.join(t.races.select("raceId", "year"), "raceId")
        .groupBy("year")
        .agg(F.sum("points").alias("total_points"))
        .orderBy("year")
    )


def retirements_by_year(t, patterns: Sequence[str] = DEFAULT_STATUS_PATTERNS) -> DataFrame:
    """Per season, results whose status matches a pattern (case-insensitive
    ``LIKE``), as a count and a share of all that season's results.

    One pass over results: the matching count and the season total are one
    conditional aggregate, so results are scanned and shuffled once.
    """
    matched = F.lit(False)
    for pattern in patterns:
        matched = matched | F.col("status").ilike(pattern)
    status = t.status_codes.select("statusId", matched.alias("matched"))
    results = distinct_results(t.results, "raceId", "statusId")
    per_year = (
        results.join(t.races.select("raceId", "year"), "raceId")
        .join(status, "statusId", "left")
        .groupBy("year")
        .agg(
            F.count_if(F.coalesce(F.col("matched"), F.lit(False))).alias("total_retirements"),
            F.count(F.lit(1)).alias("all_results"),
        )
    )
    return (
        per_year.filter(F.col("total_retirements") > 0)
        .select(
            "year",
            "total_retirements",
            (F.lit(100.0) * F.col("total_retirements") / F.col("all_results")).alias(
                "retirement_percentage"
            ),
        )
        .orderBy("year")
    )


def pole_positions(t) -> DataFrame:
    """All-time count of qualifying first places per driver id (every
    qualifying row counts), with the driver's names."""
    poles = (
        t.qualifying.filter(F.col("position") == 1)
        .groupBy("driverId")
        .agg(F.count(F.lit(1)).alias("pole_positions"))
    )
    return (
        poles.join(t.drivers.select("driverId", "forename", "surname"), "driverId")
        .select("forename", "surname", "pole_positions")
        .orderBy(F.desc("pole_positions"), "forename", "surname")
    )


def _wins_by(t, key: str) -> DataFrame:
    wins = distinct_results(t.results.filter(is_number_win("position")), key)
    return wins.groupBy(key).agg(F.count(F.lit(1)).alias("wins"))


def constructor_wins(t) -> DataFrame:
    """All-time wins per constructor id, named; same-named teams stay apart."""
    return (
        _wins_by(t, "constructorId")
        .join(t.constructors.select("constructorId", "name"), "constructorId")
        .select("name", "wins")
        .orderBy(F.desc("wins"), "name")
    )


def races_per_circuit(t) -> DataFrame:
    """Races held per circuit id, with the circuit's name and country."""
    counts = t.races.groupBy("circuitId").agg(F.count(F.lit(1)).alias("race_count"))
    return (
        counts.join(t.circuits.select("circuitId", "name", "country"), "circuitId")
        .select("name", "country", "race_count")
        .orderBy(F.desc("race_count"), "name", "country")
    )


def driver_wins(t) -> DataFrame:
    """All-time wins per driver id, named; namesakes stay apart."""
    return (
        _wins_by(t, "driverId")
        .join(t.drivers.select("driverId", "forename", "surname"), "driverId")
        .select("forename", "surname", F.col("wins").alias("victories"))
        .orderBy(F.desc("victories"), "forename", "surname")
    )


def circuit_locations(t) -> DataFrame:
    """Every circuit with its coordinates and link, for a map."""
    return t.circuits.select("name", "country", "lat", "lng", "url")


CIRCUIT_LOCATIONS_SQL = "SELECT name, country, lat, lng, url FROM circuits"


def driver_details(t) -> DataFrame:
    """Every driver's names, nationality and link."""
    return t.drivers.select("forename", "surname", "nationality", "url")


DRIVER_DETAILS_SQL = "SELECT forename, surname, nationality, url FROM drivers"


def constructor_details(t) -> DataFrame:
    """Every constructor's name, nationality and link, in name order."""
    return t.constructors.select("name", "nationality", "url").orderBy(*name_order("name"))


CONSTRUCTOR_DETAILS_SQL = """
SELECT name, nationality, url FROM constructors ORDER BY lower(name), name
"""


def season_openers(t) -> DataFrame:
    """Round-1 races with their own links, newest season first."""
    return t.races.filter(F.col("round") == 1).select("year", "url").orderBy(F.desc("year"))


SEASON_OPENERS_SQL = "SELECT year, url FROM races WHERE round = 1 ORDER BY year DESC"


def results_by_year_rank(t, year: int = DEFAULT_YEAR_RANK[0], rank: int = DEFAULT_YEAR_RANK[1]) -> DataFrame:
    """Who finished in place ``rank`` in each race of season ``year``.

    ``rank`` is the finishing position, not the fastest-lap rank column.
    """
    races = t.races.filter(F.col("year") == year).select(
        "raceId", "circuitId", "name", to_date_strict("date").alias("date")
    )
    results = distinct_results(
        t.results.select("resultId", "raceId", "driverId", number_int("position").alias("rank")).filter(
            F.col("rank") == rank
        ),
        "raceId",
        "driverId",
        "rank",
    )
    return (
        results.join(races, "raceId")
        .join(t.drivers.select("driverId", "forename", "surname"), "driverId")
        .join(t.circuits.select("circuitId", "country"), "circuitId")
        .select("date", "country", "name", "forename", "surname", "rank")
        .orderBy(F.col("date").asc_nulls_first())
    )


def constructor_names(t) -> DataFrame:
    """Every constructor name, repeats kept, in name order."""
    return t.constructors.select("name").orderBy(*name_order("name"))


CONSTRUCTOR_NAMES_SQL = "SELECT name FROM constructors ORDER BY lower(name), name"


def _tenure(results: DataFrame, constructors: DataFrame, t) -> DataFrame:
    """Span of seasons and scored entries per (team name, driver name).

    Results are first reduced to one row per (constructorId, driverId) with
    first and last year and scored entries, so the name joins and the final
    grouping by names see one row per pairing instead of one per result.
    """
    by_ids = (
        results.join(t.races.select("raceId", "year"), "raceId")
        .groupBy("constructorId", "driverId")
        .agg(
            F.min("year").alias("debut"),
            F.max("year").alias("fin"),
            F.count("points").alias("nbr_gp"),
        )
    )
    by_names = (
        by_ids.join(constructors.select("constructorId", F.col("name").alias("ecurie")), "constructorId")
        .join(t.drivers.select("driverId", F.col("forename").alias("forname"), "surname"), "driverId")
        .groupBy("ecurie", "forname", "surname")
        .agg(F.min("debut").alias("debut"), F.max("fin").alias("fin"), F.sum("nbr_gp").alias("nbr_gp"))
    )
    return by_names.select(
        "ecurie",
        "forname",
        "surname",
        (F.col("fin") + 1 - F.col("debut")).cast("int").alias("annee"),
        "debut",
        "fin",
        "nbr_gp",
    )


def constructor_driver_tenure(t, name: str = DEFAULT_TEAM) -> DataFrame:
    """For one team name (case ignored), each driver name's span of seasons and
    scored entries with that team, longest span first."""
    teams = t.constructors.filter(equals_ignoring_case("name", name)).select("constructorId", "name")
    results = distinct_results(
        t.results.select("resultId", "raceId", "driverId", "constructorId", "points").join(
            teams.select("constructorId"), "constructorId", "left_semi"
        ),
        "raceId",
        "driverId",
        "constructorId",
        "points",
    )
    return _tenure(results, teams, t).orderBy(F.desc("annee"), "ecurie", "forname", "surname")


def constructor_driver_tenure_all(t) -> DataFrame:
    """The tenure table for every team name at once (no order)."""
    results = distinct_results(t.results, "raceId", "driverId", "constructorId", "points")
    return _tenure(results, t.constructors, t)
