"""Table specifications for the racing data.

Three layers share these names:

* **raw** tables, as the exports arrive (numbers the source writes as text stay
  text, ``\\N`` marks a missing value);
* **cleaned** exports, the raw tables minus the columns no later stage uses;
* **source** tables, the cleaned tables with dates and numbers typed, keyed and
  checked on load.

Everything a stage needs to know about a table (columns, keys, references,
columns to drop, typed columns) lives here so the stages stay generic.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The missing-value marker the raw exports write in place of an empty value.
MARKER = "\\N"

# Longest text a source table accepts, in characters.
MAX_TEXT_LENGTH = 255

SPARK_TYPES = {
    "string": T.StringType,
    "int": T.IntegerType,
    "bigint": T.LongType,
    "double": T.DoubleType,
    "date": T.DateType,
}


@dataclass(frozen=True)
class TableSpec:
    name: str
    # Raw columns in file order, with their raw Spark SQL types.
    raw: tuple[tuple[str, str], ...]
    # Primary key of the source table (several columns for a composite key).
    key: tuple[str, ...]
    # Columns the cleaning stage drops before export.
    drop: tuple[str, ...] = ()
    # Columns the load stage types: name -> "int", "bigint", "double" or "date".
    typed: dict[str, str] = field(default_factory=dict)

    @property
    def raw_columns(self) -> list[str]:
        return [c for c, _ in self.raw]

    @property
    def kept_columns(self) -> list[str]:
        return [c for c, _ in self.raw if c not in self.drop]

    def raw_type(self, column: str) -> str:
        return dict(self.raw)[column]

    def source_type(self, column: str) -> str:
        return self.typed.get(column, self.raw_type(column))

    @property
    def source_schema(self) -> T.StructType:
        return T.StructType(
            [
                T.StructField(c, SPARK_TYPES[self.source_type(c)](), True)
                for c in self.kept_columns
            ]
        )

    @property
    def text_columns(self) -> list[str]:
        """Kept columns that stay text in the source table."""
        return [c for c in self.kept_columns if self.source_type(c) == "string"]


_SCHEDULE = tuple(
    f"{session}_{part}"
    for session in ("fp1", "fp2", "fp3", "quali", "sprint")
    for part in ("date", "time")
)

TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in [
        TableSpec(
            "circuits",
            (
                ("circuitId", "bigint"),
                ("circuitRef", "string"),
                ("name", "string"),
                ("location", "string"),
                ("country", "string"),
                ("lat", "double"),
                ("lng", "double"),
                ("alt", "string"),
                ("url", "string"),
            ),
            key=("circuitId",),
            typed={"alt": "int"},
        ),
        TableSpec(
            "races",
            (
                ("raceId", "bigint"),
                ("year", "int"),
                ("round", "int"),
                ("circuitId", "bigint"),
                ("name", "string"),
                ("date", "string"),
                ("time", "string"),
                ("url", "string"),
            )
            + tuple((c, "string") for c in _SCHEDULE),
            key=("raceId",),
            drop=("time",) + _SCHEDULE,
            typed={"date": "date"},
        ),
        TableSpec(
            "drivers",
            (
                ("driverId", "bigint"),
                ("driverRef", "string"),
                ("number", "string"),
                ("code", "string"),
                ("forename", "string"),
                ("surname", "string"),
                ("dob", "string"),
                ("nationality", "string"),
                ("url", "string"),
            ),
            key=("driverId",),
            drop=("driverRef", "number", "code"),
            typed={"dob": "date"},
        ),
        TableSpec(
            "constructors",
            (
                ("constructorId", "bigint"),
                ("constructorRef", "string"),
                ("name", "string"),
                ("nationality", "string"),
                ("url", "string"),
            ),
            key=("constructorId",),
            drop=("constructorRef",),
        ),
        TableSpec(
            "constructor_results",
            (
                ("constructorResultsId", "bigint"),
                ("raceId", "bigint"),
                ("constructorId", "bigint"),
                ("points", "double"),
                ("status", "string"),
            ),
            key=("constructorResultsId",),
            drop=("status",),
        ),
        TableSpec(
            "constructor_standings",
            (
                ("constructorStandingsId", "bigint"),
                ("raceId", "bigint"),
                ("constructorId", "bigint"),
                ("points", "double"),
                ("position", "int"),
                ("positionText", "string"),
                ("wins", "int"),
            ),
            key=("constructorStandingsId",),
            drop=("positionText",),
        ),
        TableSpec(
            "driver_standings",
            (
                ("driverStandingsId", "bigint"),
                ("raceId", "bigint"),
                ("driverId", "bigint"),
                ("points", "double"),
                ("position", "int"),
                ("positionText", "string"),
                ("wins", "int"),
            ),
            key=("driverStandingsId",),
            drop=("positionText",),
        ),
        TableSpec(
            "results",
            (
                ("resultId", "bigint"),
                ("raceId", "bigint"),
                ("driverId", "bigint"),
                ("constructorId", "bigint"),
                ("number", "string"),
                ("grid", "int"),
                ("position", "string"),
                ("positionText", "string"),
                ("positionOrder", "int"),
                ("points", "double"),
                ("laps", "int"),
                ("time", "string"),
                ("milliseconds", "string"),
                ("fastestLap", "string"),
                ("rank", "string"),
                ("fastestLapTime", "string"),
                ("fastestLapSpeed", "string"),
                ("statusId", "bigint"),
            ),
            key=("resultId",),
            typed={
                "number": "int",
                "position": "int",
                "milliseconds": "bigint",
                "fastestLap": "int",
                "rank": "int",
                "fastestLapSpeed": "double",
            },
        ),
        TableSpec(
            "lap_times",
            (
                ("raceId", "bigint"),
                ("driverId", "bigint"),
                ("lap", "int"),
                ("position", "int"),
                ("time", "string"),
                ("milliseconds", "bigint"),
            ),
            key=("raceId", "driverId", "lap"),
        ),
        TableSpec(
            "pit_stops",
            (
                ("raceId", "bigint"),
                ("driverId", "bigint"),
                ("stop", "int"),
                ("lap", "int"),
                ("time", "string"),
                ("duration", "string"),
                ("milliseconds", "bigint"),
            ),
            key=("raceId", "driverId", "stop"),
        ),
        TableSpec(
            "qualifying",
            (
                ("qualifyId", "bigint"),
                ("raceId", "bigint"),
                ("driverId", "bigint"),
                ("constructorId", "bigint"),
                ("number", "int"),
                ("position", "int"),
                ("q1", "string"),
                ("q2", "string"),
                ("q3", "string"),
            ),
            key=("qualifyId",),
        ),
        TableSpec("race_series", (("raceId", "bigint"), ("seriesId", "bigint")), key=("raceId",)),
        TableSpec("seasons", (("year", "int"), ("url", "string")), key=("year",)),
        TableSpec(
            "status_codes", (("statusId", "bigint"), ("status", "string")), key=("statusId",)
        ),
    ]
}

# Order of the load stage: every parent is loaded before its children.
LOAD_ORDER: tuple[str, ...] = (
    "circuits",
    "races",
    "drivers",
    "constructors",
    "constructor_standings",
    "driver_standings",
    "results",
    "lap_times",
    "pit_stops",
    "qualifying",
    "seasons",
    "status_codes",
)

# The twelve raw tables every data folder holds, in the order the profiling
# and cleaning stages list them.
RAW_TABLES: tuple[str, ...] = (
    "circuits",
    "races",
    "drivers",
    "constructors",
    "results",
    "qualifying",
    "pit_stops",
    "lap_times",
    "driver_standings",
    "constructor_standings",
    "seasons",
    "status_codes",
)


@dataclass(frozen=True)
class Reference:
    """A declared foreign key: ``child.column`` must name a row of ``parent``."""

    child: str
    column: str
    parent: str
    parent_column: str

    @property
    def label(self) -> str:
        return f"{self.child}.{self.column}"


# Tables an export may or may not include: per-race team points. Stages
# process them when asked (``ALL_RAW_TABLES`` / ``FULL_LOAD_ORDER``); a data
# folder without them reports them absent rather than failing.
OPTIONAL_TABLES: tuple[str, ...] = ("constructor_results",)

ALL_RAW_TABLES: tuple[str, ...] = RAW_TABLES[:4] + OPTIONAL_TABLES + RAW_TABLES[4:]

# The load order with the optional tables, parents still first.
FULL_LOAD_ORDER: tuple[str, ...] = LOAD_ORDER[:4] + OPTIONAL_TABLES + LOAD_ORDER[4:]

# Every reference the source schema declares. results.statusId is deliberately
# absent: the source schema never declared it.
REFERENCES: tuple[Reference, ...] = (
    Reference("races", "circuitId", "circuits", "circuitId"),
    Reference("results", "raceId", "races", "raceId"),
    Reference("results", "driverId", "drivers", "driverId"),
    Reference("results", "constructorId", "constructors", "constructorId"),
    Reference("qualifying", "raceId", "races", "raceId"),
    Reference("qualifying", "driverId", "drivers", "driverId"),
    Reference("qualifying", "constructorId", "constructors", "constructorId"),
    Reference("lap_times", "raceId", "races", "raceId"),
    Reference("lap_times", "driverId", "drivers", "driverId"),
    Reference("pit_stops", "raceId", "races", "raceId"),
    Reference("pit_stops", "driverId", "drivers", "driverId"),
    Reference("driver_standings", "raceId", "races", "raceId"),
    Reference("driver_standings", "driverId", "drivers", "driverId"),
    Reference("constructor_standings", "raceId", "races", "raceId"),
    Reference("constructor_standings", "constructorId", "constructors", "constructorId"),
)

# References of the optional tables; checked on load like the others.
OPTIONAL_REFERENCES: tuple[Reference, ...] = (
    Reference("constructor_results", "raceId", "races", "raceId"),
    Reference("constructor_results", "constructorId", "constructors", "constructorId"),
)


def references_of(child: str) -> list[Reference]:
    """The declared references of one table, optional tables included."""
    return [r for r in REFERENCES + OPTIONAL_REFERENCES if r.child == child]
