"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is 64 bits: each bit is the majority vote of that bit over the
hashes of a document's word shingles. Documents whose fingerprints differ in few
bits are linked, and linked documents form groups.

Links are found by multi-index hashing. A fingerprint is cut into two halves. If
two fingerprints differ in at most three bits, one half differs in at most one.
So every fingerprint is filed under each of its halves and looked up under every
half within one bit of its own; what meets there is compared in full.

Where many fingerprints share a half, the other half is cut into segments. Three
differing bits leave all but three of the segments equal, so the crowd is spread over
every choice of segments that may stay equal, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import components
from paddock.llm.rows import named, whole_row
from paddock.llm.runs import starts_of, whole_runs
from paddock.llm.words import LOWER, utf8
from paddock.session import settled

HASH_SEED = 42
# What rows without a document id count as.
NO_ID = -(1 << 63)
# A run of rows under one half up to this size is compared pair by pair in
# vectorised steps; longer runs are walked from neighbour to neighbour.
SMALL_RUN = 24
# A half under which more fingerprints are filed is crowded.
CROWDED = 1000
# Segments that the other half is then cut into; 32 bits in all.
SEGMENTS = (6, 6, 5, 5, 5, 5)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The text's 64-bit fingerprint; zero for a text without words.

    A text of fewer words than ``shingle`` is one shingle.
    """
    words = utf8(text).translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - shingle + 1].tolist(), ends[shingle - 1 :].tolist())
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, len(words) - shingle + 1)
    votes = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65536):
        octets = hashes[part : part + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` with a column ``fingerprint`` (the 64 bits as a long)."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(fingerprint(t, shingle)) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", prints(named(text)))


def _halves(marks: DataFrame) -> tuple[Column, Column]:
    """Both halves of a fingerprint, told apart by a bit above them."""
    return F.shiftrightunsigned("fingerprint", 32), F.col("fingerprint").bitwiseAND(0xFFFFFFFF) + F.lit(1 << 32)


def _one_bit_up(half: Column) -> Column:
    """The halves that have one bit more."""
    bits = F.transform(F.sequence(F.lit(0), F.lit(31)), lambda b: F.call_function("shiftleft", F.lit(1).cast("long"), b))
    return F.transform(F.filter(bits, lambda bit: half.bitwiseAND(bit) == 0), lambda bit: half.bitwiseOR(bit))


def _probes(marks: DataFrame) -> DataFrame:
    """Each fingerprint filed under its halves and under those one bit above.

    Of two halves that differ in one bit, the one without the bit looks the other
    up, so each such pair meets once.
    """

    def filed(half: Column) -> Column:
        near = F.transform(_one_bit_up(half), lambda up: F.struct(up.alias("half"), F.lit(False).alias("filed")))
        return F.concat(F.array(F.struct(half.alias("half"), F.lit(True).alias("filed"))), near)

    rows = F.concat(*map(filed, _halves(marks)))
    return marks.select("node", "fingerprint", F.explode(rows).alias("probe")).select("probe.*", "node", "fingerprint")


def _crowded_halves(marks: DataFrame, crowded: int) -> DataFrame:
    """``half, met`` for the crowded halves and those that their fingerprints look up;
    ``met`` tells whether any fingerprint is filed there."""
    filed = settled(marks.select(F.explode(F.array(*_halves(marks))).alias("half")).groupBy("half").count(), "halves")
    full = filed.filter(F.col("count") > crowded).select(F.explode(F.concat(F.array("half"), _one_bit_up(F.col("half")))).alias("half"))
    met = filed.select("half", F.lit(True).alias("met"))
    return settled(full.distinct().join(met, "half", "left").select("half", F.coalesce("met", F.lit(False)).alias("met")), "crowded_halves")


def _spread(probes: DataFrame, halves: DataFrame, most: int) -> DataFrame:
    """``probes`` with the ``place`` where each is compared: its half or, if crowded, its half
    and each choice of segments that can be equal. Rows that would meet nothing go."""
    upper, lower = F.shiftrightunsigned("fingerprint", 32), F.col("fingerprint").bitwiseAND(0xFFFFFFFF)
    other = F.when(F.col("half") < 1 << 32, lower).otherwise(upper)
    ends = np.cumsum(SEGMENTS).tolist()
    masks = [((1 << width) - 1) << (end - width) for width, end in zip(SEGMENTS, ends)]
    places = [F.xxhash64("half", F.lit(mask), other.bitwiseAND(mask)) for mask in map(sum, combinations(masks, len(masks) - most))]
    joined = probes.join(halves, "half", "left").filter("met is null or met")
    return joined.withColumn("place", F.explode(F.when(F.col("met"), F.array(*places)).otherwise(F.array("half")))).select("place", "filed", "node", "fingerprint")


def _walk(marks: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (as positions) that connect all marks within ``most`` bits, directly or
    through others: one link for each mark reached, never all pairs."""
    left, reached = np.arange(1, len(marks)), [0]
    sources, targets = [], []
    while len(left):
        if not reached:
            reached, left = [int(left[0])], left[1:]
        at = reached.pop()
        near = np.bitwise_count(marks[left] ^ marks[at]) <= most
        if near.any():
            found = left[near]
            sources.append(np.full(len(found), at))
            targets.append(found)
            reached.extend(found.tolist())
            left = left[~near]
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *sources]), np.concatenate([none, *targets])


def _meet(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Links between the fingerprints that share a place, from rows sorted by place."""
    for places, filed, nodes, marks in whole_runs(batches):
        marks = marks.view(np.uint64)
        starts = np.flatnonzero(starts_of(places))
        sizes = np.diff(np.append(starts, len(places)))
        own = np.add.reduceat(filed.astype(np.int64), starts) > 0
        keep = np.repeat((sizes > 1) & (sizes <= SMALL_RUN) & own, sizes)
        h, n, m = places[keep], nodes[keep], marks[keep]
        links = []
        for step in range(1, SMALL_RUN):
            same = np.flatnonzero(h[:-step] == h[step:]) if len(h) > step else []
            if not len(same):
                break
            same = same[np.bitwise_count(m[same] ^ m[same + step]) <= most]
            links.append((n[same], n[same + step]))
        for k in np.flatnonzero((sizes > SMALL_RUN) & own):
            run = slice(starts[k], starts[k] + sizes[k])
            a, b = _walk(marks[run], most)
            links.append((nodes[run][a], nodes[run][b]))
        if links:
            a, b = (np.concatenate(side) for side in zip(*links))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _links(marks: DataFrame, most: int, crowded: int = CROWDED) -> DataFrame:
    """``a, b``: nodes within ``most`` bits, or enough of these pairs to connect them all."""
    probes = _spread(_probes(marks), _crowded_halves(marks, crowded), most)
    met = probes.repartition("place").sortWithinPartitions("place")
    return met.mapInArrow(lambda batches: _meet(batches, most), "a long, b long")


def _grouped(marks: DataFrame, most: int) -> DataFrame:
    """``marks``, one row per fingerprint, with the ``group`` that each belongs to."""
    nodes = marks.withColumn("node", F.col("fingerprint"))
    return settled(nodes.join(components(_links(nodes, most)), "node", "left").withColumn("group", F.coalesce("component", "node")), "groups")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, most: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Fingerprints that differ in at most ``most`` bits (three at the most) are
    linked; ``component_id`` is the smallest ``doc_id`` that a document reaches over
    links, itself included. Equal fingerprints are one node, so thousands of copies
    cost one comparison. Texts without words share fingerprint zero and are linked
    like any other. Rows without a ``doc_id`` link others, too; a group of nothing else has
    no ``component_id``. Repeated rows are returned as often as they occur.
    """
    if not 0 <= most <= 3:
        raise ValueError("two halves with one-bit neighbourhoods find differences of 0 to 3 bits")
    prints = settled(with_fingerprints(docs.select(named(doc_id).alias("doc_id"), named(text).alias("_text")), "_text", shingle).drop("_text"), "fingerprints")
    marks = settled(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "marks")
    groups = _grouped(marks, most)
    first = groups.groupBy("group").agg(F.min("first").alias("component_id"))
    found = groups.join(first, "group").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def without_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, most: int = 3) -> DataFrame:
    """One row of ``docs`` for each group of near copies: the one with the smallest id.

    Groups are formed over fingerprints, so rows that share an id or have none are told
    apart by their texts. Rows with an id go before rows without. Of repeated rows one
    stays.
    """
    if not 0 <= most <= 3:
        raise ValueError("two halves with one-bit neighbourhoods find differences of 0 to 3 bits")
    keyed = docs.select(
        F.coalesce(named(doc_id).cast("long"), F.expr(f"bigint('{NO_ID}')")).alias("holder"), F.xxhash64(named(text)).alias("text_key"),
        named(text).alias("_text"), whole_row(docs).alias("_row"),
    )
    prints = with_fingerprints(keyed.select("holder", "text_key", "_text"), "_text", shingle).drop("_text")
    first = F.min(F.struct((F.col("holder") == NO_ID).alias("unnamed"), "holder", "text_key"))
    marks = settled(prints.groupBy("fingerprint").agg(first.alias("first")), "marks")
    groups = _grouped(marks, most).groupBy("group").agg(F.min("first").alias("first"))
    rows = keyed.groupBy("holder", "text_key").agg(F.min("_row").alias("_row"))
    return rows.join(groups.select("first.holder", "first.text_key"), ["holder", "text_key"], "left_semi").select("_row.*")
