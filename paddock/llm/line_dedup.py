"""Remove lines that many documents repeat.

Lines are compared by a 128-bit digest. One row for each occurrence of a line is
range-partitioned by digest, then document, and sorted the same way, so a task
streams over the documents of one line after another: the first is the one that
keeps the line, the others lose it. What comes back is a compressed bitmap of kept
lines per document, not text.

A line that is everywhere spans several ranges. Lines at the edge of a range are
left open there and settled by their totals over all ranges; there are at most two
of them for each range.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.rows import named, whole_row
from paddock.llm.runs import marking_last, starts_of, whole_runs
from paddock.llm.words import BLANKS, LOWER, utf8
from paddock.session import settled

# What rows without a document id count as: one document before all others.
NO_ID = -(1 << 63)
APPLIED = T.StructType().add("text", T.StringType()).add("n_lines", T.LongType()).add("n_dropped", T.LongType())
PLACES = "high long, low long, holder long, text_key long, place int"


def line_digests(text: str | None, shortest: int) -> Iterator[tuple[int, int, int]]:
    """A 128-bit digest (two signed halves) and the position of each line of at
    least ``shortest`` code points. Blanks at a line's ends and the case of A-Z do
    not count."""
    for place, line in enumerate(utf8(text).translate(LOWER).split(b"\n")):
        line = line.strip(BLANKS)
        if len(line) >= shortest and len(line.decode("utf-8", "surrogatepass")) >= shortest:
            digest = xxhash.xxh3_128_digest(line)
            yield int.from_bytes(digest[:8], "big", signed=True), int.from_bytes(digest[8:], "big", signed=True), place


def _line_rows(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in PLACES.split(", ")]
    for batch in batches:
        rows = [
            (high, low, holder, key, place)
            for holder, key, text in zip(*(c.to_pylist() for c in batch.columns))
            for high, low, place in line_digests(text, shortest)
        ]
        columns = zip(*rows) if rows else [[]] * 5
        types = [pa.int64()] * 4 + [pa.int32()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _repeats(batches: Iterator[pa.RecordBatch], fewest: int) -> Iterator[pa.RecordBatch]:
    """From one sorted range: occurrences that go, and those of lines at its edges."""
    begins = True
    for (high, low, holder, key, place), ends in marking_last(whole_runs(batches)):
        line = starts_of(high, low)
        run = np.cumsum(line) - 1
        nth = np.cumsum(starts_of(high, low, holder))
        starts = np.flatnonzero(line)
        nth -= nth[starts][run] - 1
        documents = np.maximum.reduceat(nth, starts)
        edge = ((run == 0) & begins) | ((run == run[-1]) & ends)
        out = edge | ((documents[run] >= fewest) & (nth > 1))
        columns = [pa.array(c[out]) for c in (high, low, holder, key, place, edge)]
        yield pa.RecordBatch.from_arrays(columns, names=["high", "low", "holder", "text_key", "place", "edge"])
        begins = False


@F.pandas_udf(T.BinaryType())
def _bitmap(dropped: pd.Series) -> pd.Series:
    """Compressed bits up to the last dropped line: 1 keeps a line, 0 drops it."""

    def packed(places) -> bytes:
        keep = np.ones((max(places) // 8 + 1) * 8, np.uint8)
        keep[places] = 0
        return zlib.compress(np.packbits(keep).tobytes())

    return dropped.map(packed)


def kept_lines(text: str | None, bitmap: bytes | None) -> tuple[str | None, int, int]:
    """The text of the lines that the bitmap keeps, the number of lines before, and
    how many of them went. Lines past the bitmap's end stay."""
    if bitmap is None:
        return text, (text or "").count("\n") + 1, 0
    lines = text.split("\n")
    keep = np.ones(len(lines), np.uint8)
    bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[: len(lines)]
    keep[: len(bits)] = bits
    return "\n".join(line for line, stays in zip(lines, keep) if stays), len(lines), len(lines) - int(keep.sum())


@F.pandas_udf(APPLIED)
def _applied(texts: pd.Series, bitmaps: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([kept_lines(t, b) for t, b in zip(texts, bitmaps)], columns=["text", "n_lines", "n_dropped"])


def repeated_line_bitmaps(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shortest: int = 40, fewest: int = 5) -> DataFrame:
    """``holder, text_key, keep``: which lines stay, for each document that loses any.

    A line of at least ``shortest`` code points that ``fewest`` or more documents hold
    stays only in the one with the largest id. ``text_key`` tells rows apart that
    share an id but not a text.
    """
    source = docs.select(
        F.coalesce(named(doc_id).cast("long"), F.expr(f"bigint('{NO_ID}')")).alias("holder"), F.xxhash64(named(text)).alias("text_key"), named(text)
    )
    places = settled(source.mapInArrow(lambda batches: _line_rows(batches, shortest), PLACES), "line_places")
    order = [F.col("high"), F.col("low"), F.col("holder").desc()]
    ranges = places.repartitionByRange(*order).sortWithinPartitions(*order)
    found = settled(ranges.mapInArrow(lambda batches: _repeats(batches, fewest), f"{PLACES}, edge boolean"), "repeated_lines")
    open_lines = found.filter("edge")
    totals = open_lines.groupBy("high", "low").agg(F.countDistinct("holder").alias("documents"), F.max("holder").alias("keeper"))
    # Two lines for each range at the most, so this side is small by construction.
    settled_lines = open_lines.join(F.broadcast(totals.filter(F.col("documents") >= fewest)), ["high", "low"]).filter("holder < keeper")
    dropped = found.filter("not edge").select("holder", "text_key", "place").union(settled_lines.select("holder", "text_key", "place"))
    return dropped.groupBy("holder", "text_key").agg(_bitmap(F.collect_set("place")).alias("keep"))


def without_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shortest: int = 40, fewest: int = 5) -> DataFrame:
    """``docs`` without the lines that other documents repeat, and with the columns
    ``n_lines`` (before) and ``n_dropped``.

    See ``repeated_line_bitmaps`` for which lines go. The other lines stay in place,
    repeats inside one document included. A missing or empty text is one empty line
    and stays as it is. Rows without an id count as one document with the smallest
    id; repeated rows are treated alike. Existing columns of the two new names are
    replaced.
    """
    bitmaps = repeated_line_bitmaps(docs, doc_id, text, shortest, fewest)
    keyed = docs.select(
        whole_row(docs).alias("_row"),
        named(text).alias("_text"),
        F.coalesce(named(doc_id).cast("long"), F.expr(f"bigint('{NO_ID}')")).alias("holder"),
        F.xxhash64(named(text)).alias("text_key"),
    )
    slim = keyed.withColumn("_row", F.col("_row").dropFields(f"`{text}`")) if len(docs.columns) > 1 else keyed
    applied = slim.join(bitmaps, ["holder", "text_key"], "left").withColumn("_new", _applied("_text", "keep"))
    kept = [F.col("_new.text").alias(c) if c == text else F.col("_row")[c].alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return applied.select(*kept, F.col("_new.n_lines").alias("n_lines"), F.col("_new.n_dropped").alias("n_dropped"))
