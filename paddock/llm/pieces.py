"""Encode texts into the pieces of a SentencePiece model, and decode them.

A text's pieces form a lattice whose paths are its segmentations, scored by the sum of
their pieces' scores. A forward Viterbi pass finds the best score up to each position.
It is then an exact heuristic for an A* search from the end backwards, which yields
whole segmentations in order of score, best first.

Pieces never run on from a letter into a blank, so the lattice of a text is a chain of
small ones, one for each word. The forward pass runs over all new words of a batch at
once, in arrays, and also yields what the second-best way of each word loses. The A*
search then runs only for words that can differ in a text's best few segmentations:
those that lose least.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from heapq import heappop, heappush, nsmallest
from itertools import chain, count, islice
from operator import itemgetter
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.rows import named

BLANK = "▁"
# What an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0
# Words remembered by a task; beyond that it starts anew.
HELD_WORDS = 300_000
# Words up to this length go through the forward pass together, so many at a time.
LONG_WORD, TOGETHER = 40, 4096
TEXTS = 500
FACTOR = np.uint64(0x9E3779B97F4A7C15)
EDIT = "struct<at:int,length:int,ids:array<int>>"
ENCODED = f"ids array<int>, score double, others array<struct<score:double,edits:array<{EDIT}>>>, exact boolean"
OTHERS = pa.list_(pa.struct({"score": pa.float64(), "edits": pa.list_(pa.struct({"at": pa.int32(), "length": pa.int32(), "ids": pa.list_(pa.int32())}))}))


def word_splitter(blank: str, lines: bool = True) -> Callable[[str], list[str]]:
    """Splits a text into words, each with the blanks before it. With ``lines``, line breaks
    stand alone."""
    word = re.compile(f"\n|{blank}*[^{blank}\n]+|{blank}+" if lines else f"{blank}*[^{blank}]+|{blank}+").findall

    def split(text: str) -> list[str]:
        if not text or blank * 2 in text or "\0" in text:
            return word(text)
        # Most texts have single blanks. Marking where words start is then much faster.
        marked = text.replace("\n", "\0\n\0") if lines else text
        return marked.replace(blank, "\0" + blank).replace("\0\0", "\0").strip("\0").split("\0")

    return split


class PieceModel:
    """The pieces and scores of a model, and segmentations by them."""

    def __init__(self, serialized: bytes, n_best: int = 1, scores: np.ndarray | None = None):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        self.n_best = n_best
        p = self.processor
        kinds = [(i, p.id_to_piece(i)) for i in range(p.get_piece_size())]
        self.octets = {int(piece[3:5], 16): i for i, piece in kinds if p.is_byte(i)}
        usable = [(i, piece) for i, piece in kinds if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i) or p.is_unused(i))]
        self.scores = {piece: (p.get_score(i) if scores is None else float(scores[i]), (i,)) for i, piece in usable}
        self.longest = max(map(len, self.scores), default=1)
        self.unknown = (min((s for s, _ in self.scores.values()), default=0.0) - UNKNOWN_PENALTY, (p.unk_id(),))
        joined = any(re.search(f"[^{BLANK}]{BLANK}", piece) for piece in self.scores)
        lines = any("\n" in piece and piece != "\n" for piece in self.scores)
        self.words = re.compile(r"(?s).+").findall if joined else word_splitter(BLANK, not lines)
        self.prefixed = p.normalize("a").startswith(BLANK)
        bytes_of = [piece.replace(BLANK, " ").encode() for _, piece in kinds]
        for octet, i in self.octets.items():
            bytes_of[i] = bytes([octet])
        self.bytes_of = pa.array(bytes_of, pa.large_binary())
        self._index()
        self._forget()

    def _forget(self) -> None:
        """Start with no words. Each word's number leads to its best ids (a stretch of
        ``flat``), their score, and what the second-best way loses."""
        self.number: defaultdict[str, int] = defaultdict(count().__next__)
        self.others: dict[int, list] = {}
        self.flat = np.zeros(0, np.int32)
        self.first = self.count = np.zeros(0, np.int64)
        self.score = self.gap = np.zeros(0)

    def _index(self) -> None:
        """Hash tables from a piece's characters to its number, for whole arrays."""
        pieces = sorted(self.scores)
        self.ids = np.array([self.scores[piece][1][0] for piece in pieces] + [-1], np.int32)
        self.values = np.array([self.scores[piece][0] for piece in pieces] + [-np.inf])
        keys = []
        for piece in pieces:
            key = 0
            for character in piece:
                key = (key * int(FACTOR) + ord(character) + 1) % 2**64
            keys.append(key)
        self.keys = np.array(keys + [0], np.uint64)
        self.tables, rest = [], np.arange(len(pieces))
        while len(rest):  # what shares a slot goes on to the next table
            bits = np.uint64(64 - max(10, int(len(rest) * 64).bit_length()))
            slots = (self.keys[rest] * FACTOR) >> bits
            table = np.full(1 << (64 - int(bits)), len(pieces), np.int32)
            first = np.unique(slots, return_index=True)[1]
            table[slots[first]] = rest[first]
            self.tables.append((bits, table))
            rest = np.delete(rest, first)
        self.known = np.zeros(0x110000, bool)
        self.known[[ord(piece) for piece in pieces if len(piece) == 1]] = True

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of the pieces with these keys; the last number where there is none."""
        none = len(self.keys) - 1
        every = keys.ravel()
        found = np.full(every.shape, none, np.int32)
        rest: np.ndarray | slice = slice(None)
        for bits, table in self.tables:  # only what meets another piece's key goes on to the next table
            found[rest] = table[(every[rest] * FACTOR) >> bits]
            met = np.flatnonzero(found != none) if isinstance(rest, slice) else rest[found[rest] != none]
            rest = met[self.keys[found[met]] != every[met]]
        found[rest] = none
        return found.reshape(keys.shape)

    def _forward(self, characters: np.ndarray) -> tuple[np.ndarray, ...]:
        """The best ids of words of one length (all in a row, and how many each), their
        scores, and what the second-best ways lose. Each column holds a word's characters."""
        size, n = characters.shape
        widest = min(size, self.longest)
        pieces = np.full((size + 1, widest, n), len(self.keys) - 1, np.int32)  # by end; the widest first
        keys = np.zeros((size, n), np.uint64)
        for width in range(1, widest + 1):
            keys = keys[: size - width + 1] * FACTOR + characters[width - 1 :] + np.uint64(1)
            pieces[width:, widest - width] = self._look_up(keys)
        best, second = np.zeros((size + 1, n)), np.full((size + 1, n), -np.inf)
        back = np.zeros((size + 1, n), np.int64)
        each = np.arange(n)
        for end in range(1, size + 1):
            own = self.values[pieces[end, max(0, widest - end) :]]
            starts = slice(max(0, end - widest), end)
            totals = best[starts] + own
            top = totals.argmax(0)
            best[end] = totals[top, each]
            totals[top, each] = -np.inf
            second[end] = np.maximum(totals.max(0), (second[starts] + own).max(0))
            back[end] = top + starts.start
        path, at = [], np.full(n, size)
        while at.any():
            start = back[at, each]
            path.append(np.where(at > 0, self.ids[pieces[at, np.maximum(widest - (at - start), 0) % widest, each]], -1))
            at = np.where(at > 0, start, 0)
        rows = np.array(path[::-1]).T
        return rows[rows >= 0], (rows >= 0).sum(1), best[size], best[size] - second[size]

    def _alone(self, word: str) -> tuple[np.ndarray, ...]:
        """The same for one word of any length, with unknown characters or without."""
        first, *rest = self.segmentations(word, 2)
        gap = first[0] - rest[0][0] if rest else np.inf
        return np.array(first[1], np.int32), np.array([len(first[1])]), np.array([first[0]]), np.array([gap])

    def _learn(self) -> None:
        """Segment the words that got a number since the last time."""
        words = list(islice(self.number, len(self.count), None))
        if not words:
            return
        characters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(sizes) - sizes
        alone = (sizes > LONG_WORD) | ~np.logical_and.reduceat(self.known[characters], starts)
        learnt, order = [self._alone(words[k]) for k in np.flatnonzero(alone)], [np.flatnonzero(alone)]
        for size in np.unique(sizes[~alone]):
            alike = np.flatnonzero((sizes == size) & ~alone)
            for k in range(0, len(alike), TOGETHER):
                some = alike[k : k + TOGETHER]
                learnt.append(self._forward(characters[starts[some] + np.arange(size)[:, None]].astype(np.uint64)))
                order.append(some)
        flat, counts, score, gap = (np.concatenate(parts) for parts in zip(*learnt))
        back = np.argsort(np.concatenate(order))
        self.first = np.concatenate([self.first, (len(self.flat) + np.cumsum(counts) - counts)[back]])
        self.flat, self.count = np.concatenate([self.flat, flat]), np.concatenate([self.count, counts[back]])
        self.score, self.gap = np.concatenate([self.score, score[back]]), np.concatenate([self.gap, gap[back]])

    def _single(self, character: str) -> tuple[float, tuple[int, ...]]:
        """An unknown character: its bytes, if the model has pieces for them."""
        octets = character.encode("utf-8", "surrogatepass")
        return (self.unknown[0], tuple(self.octets[b] for b in octets)) if self.octets else self.unknown

    def segmentations(self, word: str, n_best: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n_best`` segmentations of a normalised word with their scores, best
        first; ties go to the longer last piece."""
        size, longest, scores = len(word), self.longest, self.scores
        best = [0.0] + [-np.inf] * size
        into: list[list] = [[] for _ in range(size + 1)]
        for end in range(1, size + 1):
            top, edges = -np.inf, into[end]
            for start in range(max(0, end - longest), end):
                piece = scores.get(word[start:end])
                if piece is None:
                    if start < end - 1:
                        continue
                    piece = self._single(word[start])
                total = best[start] + piece[0]
                edges.append((start, piece))
                if total > top:
                    top = total
            best[end] = top
        found: list[tuple[float, tuple[int, ...]]] = []
        # Equal totals go to the way that is furthest, or runs of one letter, which have
        # very many equal ways, would all be followed side by side.
        queue, tick = [(0.0, size, 0, 0.0, None)], 0
        while queue and len(found) < n_best:
            _, end, _, score, way = heappop(queue)
            if not end:
                ids: list[int] = []
                while way:
                    ids += way[0]
                    way = way[1]
                found.append((score, tuple(ids)))
                continue
            for start, (own, piece) in into[end]:
                tick += 1
                total = best[start] + own + score
                heappush(queue, (round(best[size] - total, 6), start, tick, own + score, (piece, way)))
        return found

    def encode(self, texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, float, list[tuple[float, list]]]]:
        """For each text the best ids and score, and the runners-up as edits of the ids."""
        if len(self.number) > HELD_WORDS:
            self._forget()
        split = [self.words(self.processor.normalize(text or "")) for text in texts]
        numbers = [np.fromiter(map(self.number.__getitem__, words), np.int64, len(words)) for words in split]
        self._learn()
        for words, found in zip(split, numbers):
            count = self.count[found]
            ends = np.cumsum(count)
            # Each id's place in the flat list: its word's first place, and its own in the word.
            places = np.repeat(self.first[found] - (ends - count), count) + np.arange(ends[-1] if len(ends) else 0)
            score = float(self.score[found].sum())
            yield self.flat[places], score, self._runners_up(words, found, ends - count, score)

    def _runners_up(self, words: list[str], found: np.ndarray, at: np.ndarray, score: float) -> list[tuple[float, list]]:
        if self.n_best == 1 or not words:
            return []
        mixed: list[tuple[float, list]] = [(0.0, [])]
        gaps = self.gap[found]
        for k in self._least(gaps).tolist():
            if gaps[k] == np.inf:
                continue
            number = int(found[k])
            own, size = self.score[number], int(self.count[number])
            if number not in self.others:
                ids = tuple(self.flat[self.first[number] : self.first[number] + size].tolist())
                self.others[number] = [way for way in self.segmentations(words[k], self.n_best) if way[1] != ids][: self.n_best - 1]
            changes = [(0.0, None), *((own - other, (int(at[k]), size, list(new))) for other, new in self.others[number])]
            mixed = nsmallest(self.n_best, ((a + b, [*edits, edit] if edit else edits) for a, edits in mixed for b, edit in changes), key=itemgetter(0))
        return [(score - loss, sorted(edits)) for loss, edits in mixed[1:]]

    def _least(self, gaps: np.ndarray) -> np.ndarray:
        """Places of the smallest gaps, ties to the first."""
        last = min(self.n_best - 1, len(gaps)) - 1
        edge = np.partition(gaps, last)[last]
        places = np.flatnonzero(gaps <= edge)
        return places[np.argsort(gaps[places], kind="stable")][: self.n_best - 1]

    def decode(self, ids) -> str:
        """The text of a list of ids."""
        return next(self.decode_all([np.asarray(ids, np.int32)]))

    def decode_all(self, lists: Sequence[np.ndarray]) -> Iterator[str]:
        """The text of each list of ids."""
        found = self.bytes_of.take(pa.array(np.concatenate(lists)))
        places = np.frombuffer(found.buffers()[1], np.int64)[np.cumsum([0, *map(len, lists)])].tolist()
        octets = memoryview(found.buffers()[2] or b"")
        for start, end in zip(places, places[1:]):
            text = str(octets[start:end], "utf-8", "replace")
            yield text[1:] if self.prefixed and text.startswith(" ") else text


def encoded_array(pieces: PieceModel, texts: list[str | None]) -> pa.Array:
    """The encodings of some texts, with whether decoding gives each text back."""
    found = list(pieces.encode(texts))
    lists = [ids for ids, _, _ in found] or [np.zeros(0, np.int32)]
    ids = pa.ListArray.from_arrays(np.cumsum([0, *(len(ids) for ids, _, _ in found)], dtype=np.int32), np.concatenate(lists))
    others = [[{"score": s, "edits": [{"at": a, "length": n, "ids": new} for a, n, new in e]} for s, e in ways] for _, _, ways in found]
    exact = [back == (text or "") for back, text in zip(pieces.decode_all(lists), texts)]
    columns = [ids, pa.array([score for _, score, _ in found], pa.float64()), pa.array(others, OTHERS), pa.array(exact, pa.bool_())]
    return pa.StructArray.from_arrays(columns, ["ids", "score", "others", "exact"])


def edited(ids: list[int], edits) -> list[int]:
    """A runner-up's ids, from the best ones and its edits."""
    for at, length, new in sorted(edits, reverse=True):
        ids = [*ids[:at], *new, *ids[at + length :]]
    return ids


def read_model(spark: SparkSession, path: str | None = None) -> bytes:
    """The bytes of a model file on any storage that Spark reads; by default the one in
    the driver's own folder that ``TOKENIZER_DIR`` names. Executors need no copy."""
    if path is None:
        return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()["content"])


class PieceCounter:
    """How often the model's own encoding uses each piece.

    Where no piece runs on into a blank or over a line break, a text's pieces are those of
    its words. Each different word is then encoded once, however often it occurs.
    """

    def __init__(self, serialized: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        size = self.processor.get_piece_size()
        joined = re.compile(f"[^{BLANK}]{BLANK}|.\n|\n.", re.S).search
        whole = any(map(joined, map(self.processor.id_to_piece, range(size))))
        self.words = re.compile(r"(?s).+").findall if whole else word_splitter(" ")
        # A word may start without a blank, but a text can't: a line break goes before it.
        self.before = "" if whole else "\n"
        self.skipped = self.processor.encode(self.before)
        # The blank that the model puts before a text.
        self.first = " " if not whole and self.processor.normalize("a").startswith(BLANK) else ""
        self.total = np.zeros(size, np.int64)
        self.held: Counter[str] = Counter()

    def add(self, text: str) -> None:
        self.held.update(self.words(self.first + text if text else text))
        if len(self.held) > HELD_WORDS:
            self.settle()

    def settle(self) -> np.ndarray:
        """The counts for all texts so far."""
        words, times = list(self.held), np.fromiter(self.held.values(), np.int64, len(self.held))
        for k in range(0, len(words), TOGETHER):
            ids = self.processor.encode([self.before + word for word in words[k : k + TOGETHER]], num_threads=1)
            each = np.repeat(times[k : k + TOGETHER], list(map(len, ids)))
            np.add.at(self.total, np.fromiter(chain.from_iterable(ids), np.int64, len(each)), each)
        np.subtract.at(self.total, np.array(self.skipped, np.int64), times.sum())
        self.held.clear()
        return self.total


def learnt_scores(docs: DataFrame, model: bytes, text: str = "text", sample: int | None = None) -> np.ndarray:
    """The log-probability of each piece, from the model's own encoding of all texts, or of
    about ``sample`` ones, picked by a hash.

    A model made by merging pairs (BPE) scores a piece by when it was merged. Such scores
    don't add up, so segmentations can't be compared by them; log-probabilities can. A piece
    that the texts lack counts as a hundredth of an occurrence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select(named(text).cast("string").alias("text")).filter("text is not null")
    if sample is not None:
        share = min(1.0, sample / max(1, docs.count()))
        texts = texts.filter(F.shiftrightunsigned(F.xxhash64("text", F.lit(1)), 11) <= int(share * ((1 << 53) - 1)))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(shared.value)
        for batch in batches:
            for one in batch.column(0).to_pylist():
                counter.add(one)
        total = counter.settle()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    counts = np.full(sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size(), 0.01)
    for row in texts.mapInArrow(counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row["id"]] = row["n"]
    return np.log(counts / counts.sum())


def encoded(docs: DataFrame, model: bytes, text: str = "text", n_best: int = 2, scores: np.ndarray | None = None) -> DataFrame:
    """``docs`` with ``ids``, ``score``, ``others`` and ``exact``.

    ``ids`` is the best segmentation of the whole text, ``others`` the ``n_best - 1`` next
    ones with their scores, as edits of ``ids`` (see ``edited``). Best means the highest sum
    of ``scores``, by default the model's own; a BPE model needs ``learnt_scores``. The
    model's library merges pairs instead, so its ids for a text may differ here and there. ``exact`` tells whether
    decoding ``ids`` gives the text back; it does not where the model's normalisation
    changes characters, as it does with U+2581. Missing and empty texts have no ids.
    Existing columns of the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, scores))

    @F.arrow_udf(ENCODED)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = PieceModel(shared.value[0], n_best, shared.value[1])
        for texts in batches:
            for k in range(0, max(len(texts), 1), TEXTS):  # small arrays keep a task's memory low
                yield encoded_array(pieces, texts[k : k + TEXTS].to_pylist())

    new = {"ids", "score", "others", "exact"}
    columns = [c for c in docs.columns if c not in new]
    return docs.select(F.struct(*map(named, columns)).alias("row"), encode(named(text)).alias("found")).select("row.*", "found.*")


def decoded(encodings: DataFrame, model: bytes, ids: str = "ids", text: str = "text") -> DataFrame:
    """``encodings`` with the decoded ``text``; missing ids give an empty text."""
    shared = encodings.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = PieceModel(shared.value)
        for lists in batches:
            yield pd.Series([pieces.decode(i if i is not None else []) for i in lists], dtype=object)

    return encodings.withColumn(text, decode(F.col(ids)))
