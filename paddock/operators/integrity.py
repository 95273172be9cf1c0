"""Key, reference and type checks that return the offending rows.

Parquet tables enforce no constraints, so each constraint a relational
source schema would declare is a job here. All checks aggregate first and
join after: a child table is reduced to its distinct reference values (with
counts) before the anti-join, so the join sees one row per value, not per
fact row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.schemas import MARKER, MAX_TEXT_LENGTH, Reference
from paddock.session import settled


def key_text(keys: Sequence[str]) -> Column:
    """A key's parts as decimal text joined by ``|``; a null part is empty."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def any_null(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that are null (in any part) or held by two or more rows,
    with how many rows hold them. Copies of a row count as a repeat."""
    keys = list(keys)
    return (
        df.select(*keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter((F.col("occurrences") > 1) | any_null(keys))
    )


def key_runs(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys of ``df`` in runs: ``keys``, ``rows`` and ``_bits``.

    ``keys`` are whole numbers. One row stands for up to 64 neighbouring values of the last
    one, with a bit for each. Rows of neighbouring keys mostly lie together, so far less is
    held and shuffled than with a row for each key.
    """
    *front, last = keys
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.col(last), F.lit(64)).cast("int"))
    return df.groupBy(*front, F.shiftright(last, 6).alias(last)).agg(F.count(F.lit(1)).alias("rows"), F.bit_or(bit).alias("_bits"))


def crowded_runs(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Empty if, and only if, no key is null or held by two or more rows: no run counts more
    rows than bits (see ``key_violations``, which names the keys)."""
    return key_runs(df, keys).filter(any_null(keys) | (F.col("rows") > F.bit_count("_bits"))).drop("_bits")


def with_leading_part(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The ``rows`` whose first key part occurs in ``wanted``, if the key has several.

    The few different parts are written first, so that Spark knows their size and drops
    other rows, such as those of other races, before it shuffles any.
    """
    if len(keys) == 1:
        return rows
    return rows.join(settled(wanted.select(keys[0]).distinct(), f"wanted_{keys[0]}"), keys[0], "left_semi")


def clashing_keys(batch: DataFrame, existing: DataFrame, keys: Sequence[str], bound: bool = True) -> DataFrame:
    """The keys of ``batch`` that are already present in ``existing``, each once.

    Both sides are shuffled as runs of keys (see ``key_runs``). The existing keys are first
    limited to the batch's range of that column (one small aggregate over
    the batch). A new batch usually covers a narrow range (new result ids,
    new races), so the range filter reaches the existing table's Parquet
    scan and row-group statistics skip most of it before anything is
    shuffled. A batch without a value in that column cannot clash. Pass
    ``bound=False`` when ``existing`` is known to be empty, to skip the
    lookup.
    """
    keys = list(keys)
    first = keys[0]
    candidates = existing.select(*keys)
    low, high = batch.agg(F.min(first), F.max(first)).first() if bound else (None, None)
    if low is None:
        return batch.select(*keys).limit(0)
    candidates = with_leading_part(candidates.filter(F.col(first).between(low, high)), batch, keys)
    held = key_runs(candidates, keys).select(*keys, F.col("_bits").alias("_held"))
    both = key_runs(batch, keys).join(held, keys).withColumn("_both", F.col("_bits").bitwiseAND(F.col("_held"))).filter("_both != 0")
    *front, last = keys
    places = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda place: F.getbit("_both", place) == 1)
    value = (F.shiftleft(last, 6) + F.col("_place")).cast(batch.schema[last].dataType)
    return both.withColumn("_place", F.explode(places)).select(*front, value.alias(last))


def _stacked(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def orphan_values(
    references: Sequence[Reference], child: Callable[[str], DataFrame], parent: Callable[[str], DataFrame]
) -> DataFrame:
    """``reference, value, rows``: non-null values of each reference with no parent
    row, and how many child rows carry each. ``child`` and ``parent`` give a
    table by name. Each table is read once, however many references it has."""
    by_child: dict[str, list[Reference]] = {}
    by_parent: dict[tuple[str, str], list[Reference]] = {}
    for r in references:
        by_child.setdefault(r.child, []).append(r)
        by_parent.setdefault((r.parent, r.parent_column), []).append(r)
    carried = [
        child(name).select(
            F.inline(F.array(*[F.struct(F.lit(r.label).alias("reference"), F.col(r.column).cast("bigint").alias("value")) for r in refs]))
        )
        for name, refs in by_child.items()
    ]
    known = [
        parent(name).select(F.explode(F.array(*[F.lit(r.label) for r in refs])).alias("reference"), F.col(key).cast("bigint").alias("value"))
        for (name, key), refs in by_parent.items()
    ]
    values = _stacked(carried).filter(F.col("value").isNotNull()).groupBy("reference", "value").agg(F.count(F.lit(1)).alias("rows"))
    return values.join(_stacked(known), ["reference", "value"], "left_anti")


def is_missing_text(value: Column) -> Column:
    """Null or the export's missing-value marker."""
    return value.isNull() | (value == F.lit(MARKER))


def too_long(value: Column) -> Column:
    """Text longer than the source limit, counted in characters."""
    return F.length(value) > MAX_TEXT_LENGTH
