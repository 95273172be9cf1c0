"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import settled


def _mark(links: DataFrame) -> tuple:
    """A row count and an order-free checksum: equal for equal link sets."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _hooked(links: DataFrame, upward: bool) -> DataFrame:
    """Link neighbours to the smallest node around each centre.

    With ``upward``, a centre passes that node to its larger neighbours; else
    to its smaller ones and itself. The minima are map-side aggregates, and the
    join that follows may be split by adaptive execution, so a centre with very
    many links is never gathered in one task.
    """
    if upward:
        around = links.union(links.select(F.col("low"), F.col("high"))).toDF("centre", "other")
    else:
        around = links.toDF("centre", "other")
    least = around.groupBy("centre").agg(F.min("other").alias("least"))
    least = least.withColumn("least", F.least("least", "centre"))
    joined = around.join(least, "centre")
    if upward:
        moved = joined.filter(F.col("other") > F.col("centre")).select(F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        moved = joined.select(F.col("other").alias("high"), F.col("least").alias("low")).union(least.select("centre", "least"))
    return moved.filter(F.col("high") > F.col("low")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node that is linked to a smaller one.

    ``links`` has two columns of comparable ids; rows with a null or with equal
    ids are ignored. ``component`` is the smallest id reachable. A node without a
    row is the smallest of its component, or has no links. Large-star and
    small-star steps alternate until nothing changes; that takes a number of
    steps logarithmic in the longest path. Each step's links are written to the
    shared folder.
    """
    a, b = links.columns
    ordered = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    current = settled(ordered.filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "links")
    mark = _mark(current)
    while mark[0]:
        current = settled(_hooked(_hooked(current, upward=True), upward=False), "links")
        before, mark = mark, _mark(current)
        if mark == before:
            break
    return current.select(F.col("high").alias("node"), F.col("low").alias("component"))
