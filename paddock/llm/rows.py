"""Whole rows, whatever their columns are called, and their places in a table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paddock.session import settled


def named(column: str) -> Column:
    """A column by its exact name, which may hold dots."""
    return F.col("`" + column.replace("`", "``") + "`")


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, out of the way of added columns."""
    return F.struct(*map(named, df.columns))


def counted_on(df: DataFrame, part: str, place: str, number: str) -> DataFrame:
    """``df`` with ``number``: each row's place from 0 in the order of ``part``, then
    ``place``, which counts from 0 within each part.

    Only the parts' row counts are summed up in one task, so there must be few parts.
    """
    before = F.sum("count").over(Window.orderBy(part)) - F.col("count")
    offsets = df.groupBy(part).count().select(part, before.alias("_before"))
    return df.join(F.broadcast(offsets), part).withColumn(number, F.col("_before") + F.col(place)).drop("_before")


def numbered(df: DataFrame, number: str, *order: Column) -> DataFrame:
    """``df`` with ``number``: each row's place, from 0, in the order given.

    Rows are dealt out by ranges and sorted there. The result is written to the shared
    folder first, so that every later step sees the same order of tied rows.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    place = F.monotonically_increasing_id()  # the partition, then 33 bits for the row
    held = ranges.withColumn("_at", place).withColumn("_part", F.shiftright("_at", 33)).withColumn("_at", F.col("_at").bitwiseAND((1 << 33) - 1))
    return counted_on(settled(held, "ordered"), "_part", "_at", number).drop("_part", "_at")


def small_slices(texts: pa.Array, size: int = 1 << 22) -> Iterator[pa.Array]:
    """Slices of an array of texts that hold about ``size`` bytes, or one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        held = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, held + size, side="right")))
        yield texts.slice(start, stop - start)
        start = stop
