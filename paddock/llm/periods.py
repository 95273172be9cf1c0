"""Find stretches of a text that repeat a few words over and over.

A run is a stretch of words with a smallest period ``p`` (words ``p`` apart are equal)
that is at least four periods long and can't be extended. Runs are found by internal
pattern matching:

1. The suffixes of the texts' words are sorted by prefix doubling. After each doubling,
   equal blocks of that length stand in one interval of the suffix array.
2. For each block that starts at a multiple of its length ``b``, a wavelet tree over the
   suffix array gives the next and the last occurrence in text order.
3. Within a run, occurrences form a progression whose step is the period. A run of period
   ``p`` holds a whole block of ``p < b <= 2p`` words, which recurs ``p`` words on or
   back, so steps from ``b / 2`` to ``b`` are all candidates there are.
4. Candidates are extended both ways, each run once.

Work and memory grow as ``n log n`` with the words of a slice of texts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.rows import named, small_slices
from paddock.llm.runs import starts_of
from paddock.llm.words import utf8

# Texts are searched together until they fill about this many bytes.
SLICE = 1 << 20
FOUND = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


class WaveletTree:
    """Order statistics over any interval of a sequence of numbers, for many at once."""

    def __init__(self, values: np.ndarray):
        self.levels, values = [], values.astype(np.int32)
        for bit in reversed(range(max(1, int(values.max(initial=0)).bit_length()))):
            ones = (values >> bit & 1).astype(bool)
            clear = np.concatenate(([0], np.cumsum(~ones, dtype=np.int32)), dtype=np.int32)
            self.levels.append((bit, clear))
            values = np.concatenate((values[~ones], values[ones]))

    @staticmethod
    def _down(clear: np.ndarray, low: np.ndarray, high: np.ndarray, a: np.ndarray, b: np.ndarray, one: np.ndarray) -> tuple:
        return np.where(one, clear[-1] + low - a, a), np.where(one, clear[-1] + high - b, b)

    def below(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many numbers of each interval are smaller than its value."""
        total = np.zeros(len(low), np.int64)
        for bit, clear in self.levels:
            a, b, one = clear[low], clear[high], (value >> bit & 1).astype(bool)
            total += np.where(one, b - a, 0)
            low, high = self._down(clear, low, high, a, b, one)
        return total

    def ranked(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The number of this rank, from 0, in each interval."""
        value = np.zeros(len(low), np.int64)
        for bit, clear in self.levels:
            a, b = clear[low], clear[high]
            one = rank >= b - a
            rank, value = np.where(one, rank - (b - a), rank), value | one.astype(np.int64) << bit
            low, high = self._down(clear, low, high, a, b, one)
        return value


def sorted_blocks(words: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """The suffix array, and for each block length from 2 on the aligned blocks that recur:
    starts, and the interval of the suffix array that holds their occurrences.

    ``room`` is the length of the text around each word. A text has no run to be found by
    blocks of over half its length, so its suffixes are not sorted further than that.
    """
    suffixes = np.argsort(words, kind="stable")
    fresh = starts_of(words[suffixes])
    slots = np.arange(len(words))  # places in the suffix array that are not settled yet
    rank, blocks, length = np.zeros(len(words), np.int64), [], 1
    while True:
        heads = np.flatnonzero(fresh)
        sizes = np.diff(np.append(heads, len(slots)))
        head, size = np.repeat(slots[heads], sizes), np.repeat(sizes, sizes)
        at = suffixes[slots]
        rank[at] = head
        tied = (size > 1) & (room[at] >= 2 * length)
        if length > 1:
            asked = tied & (at % length == 0)
            if length == 2:  # a pair recurs one word on only if its words are equal
                asked[asked] = words[at[asked]] == words[at[asked] + 1]
            blocks.append((length, at[asked], head[asked], (head + size)[asked]))
        # Texts that are too short for the next length go to the front of their group.
        slots, at, head = slots[size > 1], at[size > 1], head[size > 1]
        far = room[at] >= 4 * length
        if not far.any():
            return suffixes, blocks
        after = np.where(far, rank[np.minimum(at + length, len(rank) - 1)] + 1, 0)
        order = np.lexsort((after, head))
        suffixes[slots] = at[order]
        fresh = starts_of(head[order], after[order])
        keep = after[order] > 0
        slots, fresh = slots[keep], fresh[keep]
        length *= 2


def _reach(words: np.ndarray, a: int, b: int) -> int:
    """For how many words from ``a`` and from ``b`` on the text is the same."""
    done, width = 0, 16
    while True:
        left, right = words[a + done : a + done + width], words[b + done : b + done + width]
        n = min(len(left), len(right))
        differ = np.flatnonzero(left[:n] != right[:n])
        if len(differ):
            return done + int(differ[0])
        done, width = done + n, width * 2
        if n < width // 2:
            return done


def periodic_runs(words: np.ndarray, room: np.ndarray, least: int, times: int) -> list[tuple[int, int, int]]:
    """Start, length and period of each run in numbered words. Texts stand one after another,
    each closed by a number that occurs nowhere else."""
    suffixes, blocks = sorted_blocks(words, room)
    if not sum(len(at) for _, at, _, _ in blocks):
        return []
    tree, candidates = WaveletTree(suffixes), []
    length = np.concatenate([np.full(len(at), b) for b, at, _, _ in blocks])
    at, low, high = (np.concatenate([block[i] for block in blocks]) for i in (1, 2, 3))
    own = tree.below(low, high, at)
    for other in (own - 1, own + 1):
        there = (other >= 0) & (other < high - low)
        found = tree.ranked(low[there], high[there], other[there])
        first, step = np.minimum(found, at[there]), np.abs(found - at[there])
        near = (step < length[there]) & (2 * step >= length[there])
        candidates.append(np.stack((step[near], first[near]), 1))
    runs, backwards = [], words[::-1]
    period, start, end = 0, 0, 0
    for step, first in np.unique(np.concatenate(candidates), axis=0).tolist():
        if step == period and start <= first and first + step < end:
            continue
        last = len(words) - 1
        start, period = first - _reach(backwards, last - first + 1, last - first - step + 1), step
        end = first + step + _reach(words, first, first + step)
        if end - start >= max(least, times * period):
            runs.append((start, end - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def found_runs(texts: pa.Array, least: int, times: int) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    """The runs of each text, and the text with each run reduced to its first period."""
    split = [utf8(text).split() for text in texts.to_pylist()]
    known: dict[bytes | None, int] = defaultdict(count().__next__)
    sizes = np.array([len(words) + 1 for words in split], np.int64)
    ends = np.cumsum(sizes)
    closed = chain.from_iterable(chain(words, (None,)) for words in split)
    numbers = np.fromiter(map(known.__getitem__, closed), np.int32, sizes.sum())
    numbers[ends - 1] = len(known) + np.arange(len(split))
    runs = periodic_runs(numbers, np.repeat(sizes - 1, sizes), least, times)
    own: dict[int, list[tuple[int, int, int]]] = {}
    for start, length, period in runs:
        text = int(np.searchsorted(ends, start, side="right"))
        own.setdefault(text, []).append((int(start - ends[text] + sizes[text]), length, period))
    for text, words in enumerate(split):
        if text in own:
            edges = np.zeros(len(words) + 1, np.int64)
            for start, length, period in own[text]:
                edges[start + period] += 1
                edges[start + length] -= 1
            words = [word for word, inside in zip(words, np.cumsum(edges).tolist()) if not inside]
        yield own.get(text, []), b" ".join(words).decode("utf-8", "surrogatepass")


def with_periodic_runs(docs: DataFrame, text: str = "text", least: int = 6, times: int = 4) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``.

    ``runs`` lists start, length and period, in words from 0, of every run of at least
    ``least`` words and ``times`` periods (four at the least), by start, then period.
    ``collapsed`` is the text, one space between words, without the words that some run
    repeats: those past its first period. Missing and empty texts have no runs and
    collapse to an empty text. Columns of these names are replaced; all others stay.
    """
    if times < 4:
        raise ValueError("blocks of up to two periods find runs of four periods or more")

    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        rows = [row for part in small_slices(texts, SLICE) for row in found_runs(part, least, times)]
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        runs = pa.array([[dict(zip(("start", "length", "period"), one)) for one in own] for own, _ in rows], pa.list_(run))
        return pa.StructArray.from_arrays([runs, pa.array([kept for _, kept in rows], pa.string())], names=["runs", "collapsed"])

    others = [named(c) for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    packed = docs.select(F.struct(*others).alias("row"), found(named(text).cast("string")).alias("found"))
    return packed.select("row.*", "found.*")
