"""Remove long passages that occur earlier in the corpus, byte for byte.

Every string of ``length`` bytes that also starts earlier (in a document with a
smaller id, or further up in the same one) is covered text and goes. The search
orders the corpus by prefix-free parsing:

1. A rolling hash over short grams picks triggers: the gram with the smallest hash
   in each string of ``length`` bytes. Neighbouring strings with the same trigger form
   a phrase, so equal passages are cut into equal phrases wherever they stand.
2. The parse (one row per phrase) is sorted by trigger, then phrase, then place.
   A phrase that stands earlier too is repeated whole. Ordinary text ends here.
3. Where one trigger has different phrases, equal strings can hide in their common
   parts. Only these dictionary phrases are taken apart: their suffixes are sorted by
   their first ``length`` bytes, and of equal neighbours the first place stays.

Two equal strings always have the same trigger, so nothing is missed. Whole phrases
are compared by the 64-bit digests of phrase and trigger together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.runs import marking_last, starts_of, whole_runs
from paddock.llm.words import utf8
from paddock.session import settled

NO_ID = -(1 << 63)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Texts are parsed together until they fill about this many bytes.
CHUNK = 1 << 17
# Strings under one trigger are compared in one place up to so many phrases.
FEW_PHRASES = 1000
STRINGS = ["holder", "version", "place", "high", "low"]
PHRASES = "trigger long, phrase long, holder long, version long, place int, starts int"
CUT = T.StructType().add("kept", T.BinaryType()).add("n_bytes", T.LongType()).add("n_removed", T.LongType()).add("n_spans", T.LongType())


def rolling(data: np.ndarray, gram: int) -> np.ndarray:
    """A polynomial hash of each ``gram`` bytes, put together from powers of two."""
    part, width, factor = data.astype(np.uint64) + np.uint64(1), 1, FACTOR
    total, done = None, 0
    while True:
        if gram & width:
            n = len(data) - gram + 1
            piece = part[done : done + n]
            total = piece.copy() if total is None else total * factor + piece
            done += width
        if done == gram:
            return total
        part = part[:-width] * factor + part[width:]
        width, factor = width * 2, np.uint64(int(factor) ** 2 % 2**64)


def phrases(data: bytes, ends: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """The phrases of texts that stand one after another in ``data`` and end at
    ``ends``: trigger hash, first start, number of starts, and text of each."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 4
    hashes = rolling(np.frombuffer(data, np.uint8), gram) * FACTOR
    hashes ^= hashes >> np.uint64(29)
    hashes *= FACTOR
    # The smallest hash, then the leftmost gram: upper half and place in one number.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    window, width = length - gram + 1, 1
    while width * 2 <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[: len(least) - (window - width)], least[window - width :])
    # Texts begin, and have their last whole string, inside the shared buffer.
    begins = np.concatenate(([0], ends[:-1]))
    stops = np.maximum(begins, ends - length + 1)
    borders = np.concatenate((np.flatnonzero(least[1:] != least[:-1]) + 1, begins, stops))
    start = np.unique(borders[borders < len(least)])
    count = np.diff(np.append(start, len(least)))
    text = np.searchsorted(ends, start, side="right")
    whole = start < stops[text]
    start, count, text = start[whole], count[whole], text[whole]
    return hashes[(least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)].view(np.int64), start, count, text


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Holders, versions and bytes of texts, some together."""
    for batch in batches:
        held, size = [], 0
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            held.append((*row[:2], utf8(row[2]), *row[3:]))
            size += len(held[-1][2])
            if size >= CHUNK:
                yield tuple(zip(*held))
                held, size = [], 0
        if held:
            yield tuple(zip(*held))


def _parse(batches: Iterator[pa.RecordBatch], length: int, gram: int) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in PHRASES.split(", ")]
    digest = xxhash.xxh3_64_intdigest
    for holders, versions, texts in _chunks(batches):
        data = b"".join(texts)
        ends = np.cumsum([len(t) for t in texts])
        trigger, start, count, text = phrases(data, ends, length, gram)
        spans = zip(start.tolist(), (start + count + length - 1).tolist())
        phrase = np.fromiter((digest(data[a:b]) for a, b in spans), np.uint64, len(start)).view(np.int64)
        place = start - (ends - [len(t) for t in texts])[text]
        columns = [trigger, phrase, np.array(holders)[text], np.array(versions, np.int64)[text], place.astype(np.int32), count.astype(np.int32)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)


def _sorted_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases that stand earlier, and those to take apart, from one sorted range.

    Triggers at the range's edges may have more phrases in the next range, so their
    first phrases are taken apart as well.
    """
    begins = True
    for (trigger, phrase, holder, version, place, starts), ends in marking_last(whole_runs(batches)):
        head = starts_of(trigger, phrase)
        heads = np.flatnonzero(head)
        first = heads[np.cumsum(head) - 1]
        earlier = (holder != holder[first]) | (version != version[first]) | (place != place[first])
        run = np.cumsum(starts_of(trigger)) - 1
        several = np.bincount(run, head) > 1
        several[0] |= begins
        several[-1] |= ends
        apart = head & several[run]
        out = earlier | apart
        columns = [pa.array(c[out]) for c in (trigger, holder, version, place, starts, apart)]
        yield pa.RecordBatch.from_arrays(columns, names=["trigger", "holder", "version", "place", "starts", "apart"])
        begins = False


def _contents(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the phrases to take apart, with those their last string needs."""
    for holders, versions, texts, spans in _chunks(batches):
        rows = [
            (span["trigger"], holder, version, span["place"], span["crowded"], text[span["place"] : span["place"] + span["starts"] + length - 1])
            for holder, version, text, own in zip(holders, versions, texts, spans)
            for span in own
        ]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["trigger", "holder", "version", "place", "crowded", "content"])


def _twins(phrases: list[tuple], length: int) -> pa.RecordBatch:
    """Places of strings that have an earlier twin, from the suffix array of some phrases.

    Suffixes are sorted by their first ``length`` bytes, so twins become neighbours. The
    sort is stable and phrases come in order of place: the first of each is the earliest.
    """
    _, holders, versions, places, _, contents = zip(*phrases)
    sizes = np.fromiter(map(len, contents), np.int64, len(contents))
    counts = sizes - (length - 1)
    phrase = np.repeat(np.arange(len(contents)), counts)
    offset = np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts, counts)
    windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(b"".join(contents), np.uint8), length)
    suffixes = windows[(np.cumsum(sizes) - sizes)[phrase] + offset].view(f"S{length}").ravel()
    order = np.argsort(suffixes, kind="stable")
    ranked = suffixes[order]
    later = order[1:][ranked[1:] == ranked[:-1]]
    owner, none = phrase[later], pa.nulls(len(later), pa.int64())
    place = (np.array(places, np.int64)[owner] + offset[later]).astype(np.int32)
    columns = [np.array(holders, np.int64)[owner], np.array(versions, np.int64)[owner], place]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns), none, none], names=STRINGS)


def _digests(phrase: tuple, length: int) -> pa.RecordBatch:
    """Every string that begins in a phrase, with the halves of its digest."""
    _, holder, version, place, _, content = phrase
    number = len(content) - length + 1
    found = b"".join(xxhash.xxh3_128_digest(content[i : i + length]) for i in range(number))
    high, low = np.frombuffer(found, ">i8").astype(np.int64).reshape(-1, 2).T
    columns = [np.full(number, holder), np.full(number, version), np.arange(place, place + number, dtype=np.int32), high, low]
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names=STRINGS)


def _suffixes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Strings that begin in dictionary phrases, from phrases sorted by trigger and place.

    Phrases of whole triggers are sorted together, and only strings with an earlier twin
    come out. Phrases of crowded triggers are spread over all tasks, and every string
    comes out with its digest, to be grouped over the cluster.
    """
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
    held: list[tuple] = []
    size, before = 0, None
    for row in rows:
        if row[:4] == before:  # a repeated row of the input
            continue
        before = row[:4]
        if row[4]:
            yield _digests(row, length)
            continue
        if size >= CHUNK and held[-1][0] != row[0]:
            yield _twins(held, length)
            held, size = [], 0
        held.append(row)
        size += len(row[5])
    if held:
        yield _twins(held, length)


def cut(text: str | None, places: list[int] | None, starts: list[int] | None, length: int) -> tuple[bytes, int, int, int]:
    """The bytes left without the strings that start at the given runs of places, the
    number before, the number removed, and the number of removed stretches."""
    data = utf8(text)
    if places is None or not len(places):
        return data, len(data), 0, 0
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, places, 1)
    np.add.at(edges, np.asarray(places) + np.asarray(starts) + (length - 1), -1)
    gone = np.cumsum(edges[:-1]) > 0
    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
    return kept, len(data), int(gone.sum()), int((gone & ~np.concatenate(([False], gone[:-1]))).sum())


def _keyed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(
        F.coalesce(F.col(doc_id).cast("long"), F.expr(f"bigint('{NO_ID}')")).alias("holder"),
        F.xxhash64(text).alias("version"),
        F.col(text).alias("text"),
    )


def repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 100, gram: int = 28) -> DataFrame:
    """``holder, version, place, starts``: at ``starts`` bytes from ``place`` on, strings
    of ``length`` bytes begin that also begin earlier in the corpus."""
    source = _keyed(docs, doc_id, text)
    parse = source.filter(F.octet_length("text") >= length).mapInArrow(lambda batches: _parse(batches, length, gram), PHRASES)
    order = ["trigger", "phrase", "holder", "version", "place"]
    ranges = parse.repartitionByRange(*order).sortWithinPartitions(*order)
    found = settled(ranges.mapInArrow(_sorted_out, "trigger long, holder long, version long, place int, starts int, apart boolean"), "repeated_phrases")
    apart = found.filter("apart")
    crowded = apart.groupBy("trigger").count().select("trigger", (F.col("count") > FEW_PHRASES).alias("crowded")).filter("crowded")
    # Written out, these few triggers have a known size, and the join needs no shuffle by trigger.
    crowded = settled(crowded, "crowded_triggers")
    apart = apart.join(crowded, "trigger", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False)))
    spans = apart.groupBy("holder", "version").agg(F.collect_list(F.struct("trigger", "place", "starts", "crowded")).alias("spans"))
    dictionary = source.join(spans, ["holder", "version"]).select("holder", "version", "text", "spans")
    dictionary = dictionary.mapInArrow(lambda batches: _contents(batches, length), "trigger long, holder long, version long, place int, crowded boolean, content binary")
    together = F.when(F.col("crowded"), F.xxhash64("holder", "version", "place")).otherwise(F.col("trigger"))
    dictionary = dictionary.repartition(together).sortWithinPartitions("trigger", "holder", "version", "place")
    suffixes = settled(dictionary.mapInArrow(lambda batches: _suffixes(batches, length), "holder long, version long, place int, high long, low long"), "suffixes")
    where = F.struct("holder", "version", "place")
    common = suffixes.filter(F.col("high").isNotNull())
    firsts = common.groupBy("high", "low").agg(F.min(where).alias("first"), F.max(where).alias("last")).filter("first != last")
    later = common.join(firsts, ["high", "low"]).filter(where != F.col("first")).drop("high", "low", "first", "last")
    later = later.union(suffixes.filter(F.col("high").isNull()).drop("high", "low")).withColumn("starts", F.lit(1))
    return found.filter("not apart").select("holder", "version", "place", "starts").union(later)


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans`` for every row of ``docs``.

    ``kept`` holds the UTF-8 bytes that remain, in order (a removed stretch may end
    inside a character). Strings are judged on the input, not on what is left, and
    never cross documents; texts shorter than ``length``, empty ones and missing ones
    stay whole. Rows without an id count as the smallest id. Rows with equal id and
    text are one document and are cut alike; other rows that share an id are
    ordered by a digest of their text.
    """
    strings = repeated_strings(docs, doc_id, text, length)
    runs = strings.groupBy("holder", "version").agg(F.collect_list("place").alias("places"), F.collect_list("starts").alias("starts"))

    @F.pandas_udf(CUT)
    def left(texts: pd.Series, places: pd.Series, starts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut(*row, length) for row in zip(texts, places, starts)], columns=CUT.names)

    joined = _keyed(docs, doc_id, text).join(runs, ["holder", "version"], "left")
    own = F.when(F.col("holder") != F.expr(f"bigint('{NO_ID}')"), F.col("holder"))
    return joined.select(own.alias("doc_id"), left("text", "places", "starts").alias("_cut")).select("doc_id", "_cut.*")
