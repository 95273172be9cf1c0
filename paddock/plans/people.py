"""Who raced: drivers entered twice, and how many there were in any span of years."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.dates import to_date_strict
from paddock.functions.names import full_name
from paddock.sources.tables import TableStore

# Registers of a yearly sketch, as a power of two: a deviation of 0.8 % and 16 kB at most.
SKETCH_SIZE = 14
SKETCHES = "drivers_by_year"


@F.arrow_udf(T.StringType())
def plain_name(names: pa.Array) -> pa.Array:
    """Names without case, accents, outer spaces and repeated spaces."""
    bare = pc.replace_substring_regex(pc.utf8_normalize(pc.utf8_lower(names), form="NFD"), r"\p{M}+", "")
    return pc.utf8_trim(pc.replace_substring_regex(bare, " +", " "), characters=" ")


def duplicate_drivers(t) -> DataFrame:
    """Pairs of drivers who were probably entered twice: names at most one edit apart, one
    nationality, no two known birth dates, and never in the same race.

    Two names one edit apart become equal when each loses one character at most. So names
    meet under what is left of them, and only those pairs are compared.
    """
    drivers = t.drivers.select(
        "driverId", "nationality", to_date_strict("dob").alias("dob"), plain_name(full_name()).alias("name")
    ).filter(F.col("nationality").isNotNull())
    without = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("name"), F.lit(1))),
        lambda i: F.concat(F.left("name", i - 1), F.substring("name", i + 1, F.length("name"))),
    )
    left = drivers.withColumn("rest", F.explode(F.array_distinct(F.concat(F.array("name"), without))))
    a, b = left.alias("a"), left.alias("b")
    met = a.join(b, (F.col("a.rest") == F.col("b.rest")) & (F.col("a.nationality") == F.col("b.nationality")) & (F.col("a.driverId") < F.col("b.driverId")))
    met = met.filter(F.coalesce(F.col("a.dob") == F.col("b.dob"), F.lit(True)))
    edits = F.levenshtein("a.name", "b.name", 1)
    pairs = met.select(F.col("a.driverId").alias("driverId"), F.col("b.driverId").alias("other_id"), edits.alias("edits")).filter("edits >= 0").distinct()
    entered = t.results.select("raceId", "driverId").distinct()
    together = pairs.join(entered, "driverId").join(entered.withColumnRenamed("driverId", "other_id"), ["raceId", "other_id"])
    return pairs.join(together.select("driverId", "other_id"), ["driverId", "other_id"], "left_anti")


def store_driver_sketches(t, store: TableStore) -> None:
    """Write one sketch of the drivers of each year, of a size that results don't change."""
    raced = t.results.select("raceId", "driverId").join(t.races.select("raceId", "year"), "raceId")
    store.write(SKETCHES, raced.groupBy("year").agg(F.hll_sketch_agg("driverId", SKETCH_SIZE).alias("drivers")))


def drivers_in_any_span(store: TableStore) -> DataFrame:
    """The number of different drivers in every span of years, from the stored sketches."""
    yearly = store.read(SKETCHES)
    years = yearly.select("year")
    spans = years.select(F.col("year").alias("first_year")).join(years.select(F.col("year").alias("last_year")), F.col("first_year") <= F.col("last_year"))
    held = spans.join(yearly, F.col("year").between(F.col("first_year"), F.col("last_year")))
    merged = F.hll_sketch_estimate(F.hll_union_agg("drivers"))
    return held.groupBy("first_year", "last_year").agg(merged.alias("drivers"))
