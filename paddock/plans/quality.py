"""Data-quality jobs over the raw tables: coercion views, warehouse casts,
key, reference and type violations, and the duplicate and namesake reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.dates import to_date_strict
from paddock.functions.numbers import (
    is_castable_or_missing,
    lenient_double,
    lenient_int,
    number_double,
    number_int,
    number_long,
)
from paddock.functions.rules_sql import sql_date, sql_double, sql_lenient_int, sql_whole
from paddock.operators.cleaning import drop_columns
from paddock.operators.integrity import (
    is_missing_text,
    key_text,
    key_violations,
    orphan_values,
    too_long,
)
from paddock.schemas import MARKER, RAW_TABLES, REFERENCES, TABLES

SCHEDULE_COLUMNS = TABLES["races"].drop


def drop_race_schedule_columns(t) -> DataFrame:
    """The race table without its session schedule columns; every row and
    every other value kept exactly as stored (the date stays text)."""
    return drop_columns(t.races, SCHEDULE_COLUMNS)


DROP_RACE_SCHEDULE_COLUMNS_SQL = "SELECT raceId, year, round, circuitId, name, date, url FROM races"


def coerce_dates(t) -> DataFrame:
    """Race dates and driver birth dates parsed by the date rule, next to the
    raw text, one row per source row."""
    races = t.races.select(
        F.lit("races").alias("source"), F.col("raceId").alias("id"), F.col("date").alias("raw")
    )
    drivers = t.drivers.select(
        F.lit("drivers").alias("source"), F.col("driverId").alias("id"), F.col("dob").alias("raw")
    )
    return races.unionByName(drivers).withColumn("value", to_date_strict("raw"))


COERCE_DATES_SQL = f"""
SELECT 'races' AS source, raceId AS id, date AS raw, {sql_date('date')} AS value FROM races
UNION ALL
SELECT 'drivers', driverId, dob, {sql_date('dob')} FROM drivers
"""


def coerce_result_numbers(t) -> DataFrame:
    """Numeric text columns of results parsed by the numeric rule, one row
    per resultId."""
    return t.results.select(
        "resultId",
        number_int("number").alias("number"),
        number_int("position").alias("position"),
        number_long("milliseconds").alias("milliseconds"),
        number_int("fastestLap").alias("fastestLap"),
        number_int("rank").alias("rank"),
        number_double("fastestLapSpeed").alias("fastestLapSpeed"),
    ).dropDuplicates(["resultId"])


COERCE_RESULT_NUMBERS_SQL = f"""
SELECT DISTINCT resultId, {sql_whole('number')} AS number, {sql_whole('position')} AS position,
       {sql_whole('milliseconds', 'BIGINT')} AS milliseconds, {sql_whole('fastestLap')} AS fastestLap,
       {sql_whole('rank')} AS rank, {sql_double('fastestLapSpeed')} AS fastestLapSpeed
FROM results
"""


def sentinel_casts() -> tuple[Column, Column]:
    """Warehouse cast of a result's finish position and fastest-lap speed, as
    ``finish_position`` and ``fastest_lap_speed`` columns. The marker and any other text
    that does not cast become null."""
    return (
        lenient_int("position").cast("int").alias("finish_position"),
        lenient_double("fastestLapSpeed").cast("double").alias("fastest_lap_speed"),
    )


def sentinels_cast(where: Column) -> Column:
    """A row filter that keeps every row, and fails the job at a finish position or
    fastest-lap speed that is present but does not cast.

    As a filter it also runs when only rows are counted. ``where`` is named in the error;
    made from columns of a joined table, it holds the check back until after the join.
    """

    def passes(column: str, cast: Column, what: str) -> Column:
        message = F.concat(F.lit(f"{what} does not cast: "), F.col(column), F.lit(" in "), where)
        return F.when(is_castable_or_missing(column, cast), F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))

    position = passes("position", lenient_int("position"), "finish position")
    return position & passes("fastestLapSpeed", lenient_double("fastestLapSpeed"), "fastest lap speed")


def cast_sentinel(results: DataFrame, strict: bool = False) -> DataFrame:
    """``resultId`` with the warehouse casts; ``strict`` fails on text that does not cast."""
    checked = results.filter(sentinels_cast(F.concat(F.lit("result "), F.col("resultId").cast("string")))) if strict else results
    return checked.select("resultId", *sentinel_casts())


def cast_sentinel_lenient(t) -> DataFrame:
    return cast_sentinel(t.results).dropDuplicates(["resultId"])


def cast_sentinel_strict(t) -> DataFrame:
    return cast_sentinel(t.results, strict=True).dropDuplicates(["resultId"])


CAST_SENTINEL_LENIENT_SQL = f"""
SELECT DISTINCT resultId, {sql_lenient_int('position')} AS finish_position,
       {sql_double('fastestLapSpeed')} AS fastest_lap_speed
FROM results
"""


# Primary keys checked by the key report, in report order.
KEYED_TABLES = (
    "circuits",
    "races",
    "drivers",
    "constructors",
    "status_codes",
    "seasons",
    "results",
    "qualifying",
    "driver_standings",
    "constructor_standings",
    "lap_times",
    "pit_stops",
)


def primary_key_violations(t) -> DataFrame:
    """Every key value that is null or held by two or more rows, per keyed
    table (pit stops by race, driver and stop number)."""
    parts = []
    for name in KEYED_TABLES:
        keys = list(TABLES[name].key)
        parts.append(
            key_violations(t.table(name), keys).select(
                F.lit(name).alias("table"), key_text(keys).alias("key_value"), "occurrences"
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _pk_sql(name: str) -> str:
    keys = TABLES[name].key
    text = " || '|' || ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in keys)
    nulls = " OR ".join(f"{k} IS NULL" for k in keys)
    return (
        f"SELECT '{name}' AS \"table\", {text} AS key_value, COUNT(*) AS occurrences "
        f"FROM {name} GROUP BY {', '.join(keys)} HAVING COUNT(*) > 1 OR {nulls}"
    )


PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(_pk_sql(n) for n in KEYED_TABLES)


def foreign_key_violations(t) -> DataFrame:
    """Per declared reference, each non-null child value with no parent row
    and how many child rows carry it."""
    return orphan_values(REFERENCES, t.table, t.table)


FOREIGN_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{r.label}' AS reference, c.{r.column} AS value, COUNT(*) AS rows FROM {r.child} c "
    f"WHERE c.{r.column} IS NOT NULL AND c.{r.column} NOT IN (SELECT {r.parent_column} FROM {r.parent} "
    f"WHERE {r.parent_column} IS NOT NULL) GROUP BY c.{r.column}"
    for r in REFERENCES
)


def _type_rules():
    """Typed checks: (table, column, Spark rule, SQL rule)."""
    return [
        ("circuits", "alt", number_int, lambda c: sql_whole(c)),
        ("races", "date", to_date_strict, sql_date),
        ("drivers", "dob", to_date_strict, sql_date),
        ("results", "number", number_int, lambda c: sql_whole(c)),
        ("results", "position", number_int, lambda c: sql_whole(c)),
        ("results", "milliseconds", number_long, lambda c: sql_whole(c, "BIGINT")),
        ("results", "fastestLap", number_int, lambda c: sql_whole(c)),
        ("results", "rank", number_int, lambda c: sql_whole(c)),
        ("results", "fastestLapSpeed", number_double, sql_double),
    ]


def _length_columns(name: str) -> list[str]:
    spec = TABLES[name]
    return [c for c in spec.kept_columns if spec.raw_type(c) == "string"]


def type_violations(t) -> DataFrame:
    """Values that do not fit their declared type, and texts over the length
    limit, with how many rows hold each.

    Each table is scanned once: every check becomes an optional struct in one
    array, exploded into violation rows, and all tables share one final
    aggregate.
    """
    rules = _type_rules()
    parts = []
    for name in RAW_TABLES:
        checks = []
        for table, column, rule, _ in rules:
            if table == name:
                value = F.col(column)
                bad = ~is_missing_text(value) & rule(column).isNull()
                checks.append(F.when(bad, F.struct(F.lit(column).alias("column"), value.alias("value"), F.lit("type").alias("problem"))))
        for column in _length_columns(name):
            value = F.col(column)
            checks.append(
                F.when(too_long(value), F.struct(F.lit(column).alias("column"), value.alias("value"), F.lit("length").alias("problem")))
            )
        if not checks:
            continue
        found = t.table(name).select(
            F.explode(F.filter(F.array(*checks), lambda v: v.isNotNull())).alias("v")
        )
        parts.append(found.select(F.lit(name).alias("table"), "v.column", "v.value", "v.problem"))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy("table", "column", "value", "problem").agg(F.count(F.lit(1)).alias("rows"))


def _type_violations_sql() -> str:
    selects = []
    for table, column, _, sql_rule in _type_rules():
        selects.append(
            f"SELECT '{table}' AS \"table\", '{column}' AS \"column\", {column} AS value, 'type' AS problem "
            f"FROM {table} WHERE {column} IS NOT NULL AND {column} <> '{MARKER}' AND {sql_rule(column)} IS NULL"
        )
    for name in RAW_TABLES:
        for column in _length_columns(name):
            selects.append(
                f"SELECT '{name}', '{column}', {column}, 'length' FROM {name} WHERE length({column}) > 255"
            )
    body = "\nUNION ALL\n".join(selects)
    return f'SELECT "table", "column", value, problem, COUNT(*) AS rows FROM (\n{body}\n) GROUP BY ALL'


TYPE_VIOLATIONS_SQL = _type_violations_sql()


def qualifying_conflicts(t) -> DataFrame:
    """(race, driver) pairs listed more than once in qualifying, with the
    number of rows and of distinct positions (more than one is a conflict)."""
    return (
        t.qualifying.groupBy("raceId", "driverId")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("position").alias("positions"))
        .filter(F.col("rows") >= 2)
    )


QUALIFYING_CONFLICTS_SQL = """
SELECT raceId, driverId, COUNT(*) AS rows, COUNT(DISTINCT position) AS positions
FROM qualifying GROUP BY raceId, driverId HAVING COUNT(*) >= 2
"""


def namesake_drivers(t) -> DataFrame:
    """Exact (forename, surname) pairs held by two or more driver ids, with
    the ids in ascending order. A null name part never matches."""
    return (
        t.drivers.filter(F.col("forename").isNotNull() & F.col("surname").isNotNull())
        .groupBy("forename", "surname")
        .agg(F.array_sort(F.collect_set("driverId")).alias("driver_ids"))
        .select("forename", "surname", F.size("driver_ids").cast("bigint").alias("drivers"), "driver_ids")
        .filter(F.col("drivers") >= 2)
    )


NAMESAKE_DRIVERS_SQL = """
SELECT forename, surname, COUNT(DISTINCT driverId) AS drivers, list(DISTINCT driverId ORDER BY driverId) AS driver_ids
FROM drivers WHERE forename IS NOT NULL AND surname IS NOT NULL
GROUP BY forename, surname HAVING COUNT(DISTINCT driverId) >= 2
"""
