"""Draw documents that resemble a target corpus, by importance resampling.

Texts are seen as bags of hashed word n-grams. A bucket's gain is the logarithm of how
much more frequent it is in the target than in the corpus. A document's weight is the
mean gain of its n-grams. Adding Gumbel noise to the weights and keeping the highest sums
draws documents without replacement, in proportion to the weights' exponentials.

Texts are taken apart by Arrow kernels: words become indices into a dictionary, shifted
indices form n-grams, and only distinct n-grams are hashed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.rows import named, numbered, small_slices, whole_row
from paddock.session import settled

# What separates words, once A-Z are lower-cased: ASCII other than digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PARTS = "n_words long, n_features long, weight long"


def hashed_ngrams(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of one word, then two, up to ``longest``: the bucket of every run, and
    the row number of its text, in the order of the texts."""
    split = pc.split_pattern_regex(pc.ascii_lower(texts), BETWEEN)
    words, text = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.greater(pc.binary_length(words), 0)
    encoded = pc.dictionary_encode(words.filter(real))
    text, word = text.filter(real).to_numpy(), encoded.indices.to_numpy().astype(np.int64)
    spelled = encoded.dictionary.cast(pa.binary()).to_pylist()
    hashes, gram = np.fromiter(map(crc32, spelled), np.int64, len(spelled)), word
    yield hashes[gram] % buckets, text
    for length in range(2, longest + 1):
        # The run that starts one word earlier than its last word's predecessor grows by that word.
        grown = pc.dictionary_encode(pa.array(gram[: max(0, len(word) - length + 1)] * len(spelled) + word[length - 1 :]))
        before, last = np.divmod(grown.dictionary.to_numpy(), max(1, len(spelled)))
        pairs = zip(hashes[before].tolist(), last.tolist())
        hashes = np.fromiter((crc32(b" " + spelled[w], h) for h, w in pairs), np.int64, len(before))
        gram = grown.indices.to_numpy().astype(np.int64)
        inside = text[: len(gram)] == text[length - 1 :]
        yield hashes[gram[inside]] % buckets, text[: len(gram)][inside]


def bucket_counts(texts: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket. Each task sends one row per
    bucket at most."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in small_slices(batch.column(0)):
                for bucket, _ in hashed_ngrams(part, longest, buckets):
                    total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = texts.select(named(text).cast("string").alias("text")).mapInArrow(counted, "bucket long, n long")
    found = np.zeros(buckets, np.int64)
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[row["bucket"]] = row["n"]
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths, from its counts in both, with one added."""
    n, s_all, t_all = len(corpus), int(corpus.sum()), int(target.sum())
    ratios = ((t + 1.0) * (s_all + n) / ((s + 1.0) * (t_all + n)) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def _sums(values: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Sums of integers over each text, whose values stand together."""
    total = np.concatenate(([0], np.cumsum(values)))
    edges = np.searchsorted(text, np.arange(n_texts + 1))
    return np.diff(total[edges])


def weighed(texts: pa.Array, gains: np.ndarray, longest: int) -> pa.StructArray:
    """``n_words``, ``n_features`` and ``weight`` of each text."""
    words, features, sums = None, np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for bucket, text in hashed_ngrams(texts, longest, len(gains)):
        features += np.bincount(text, minlength=len(texts))
        sums += _sums(gains[bucket], text, len(texts))
        words = features.copy() if words is None else words
    weight = np.where(features > 0, sums // np.maximum(features, 1), 0)
    return pa.StructArray.from_arrays([pa.array(c) for c in (words, features, weight)], names=["n_words", "n_features", "weight"])


def luck(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, from a digest of seed and key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(even))).cast("long")


def with_importance(
    docs: DataFrame, target: DataFrame, longest: int = 2, buckets: int = 10_000, seed: int = 1,
    doc_id: str = "doc_id", text: str = "text", target_text: str = "text",
) -> DataFrame:
    """``row, n_words, n_features, weight, score`` for every row of ``docs``.

    ``row`` holds the row itself. Features are the runs of one to ``longest`` words;
    ``weight`` is their mean gain, and ``score`` adds the row's luck.

    Missing and empty texts have no features and weight 0. Rows without an id draw their
    luck by their text, so copies among them share it. An empty target or corpus counts
    as even.
    """
    corpus, wanted = bucket_counts(docs, text, longest, buckets), bucket_counts(target, target_text, longest, buckets)
    gains = bucket_gains(corpus, wanted)

    @F.arrow_udf(PARTS)
    def parts(texts: pa.Array) -> pa.Array:
        found = [weighed(part, gains, longest) for part in small_slices(texts)]
        return pa.concat_arrays(found or [weighed(texts, gains, longest)])

    key = F.coalesce(named(doc_id).cast("string"), F.md5(named(text).cast("string")), F.lit(""))
    rows = docs.select(whole_row(docs).alias("row"), luck(key, seed).alias("luck"), parts(named(text).cast("string")).alias("parts"))
    return rows.select("row", "parts.*", (F.col("parts.weight") + F.col("luck")).alias("score"))


def with_rank(scored: DataFrame, doc_id: str, percent: int = 10, least_words: int = 20) -> DataFrame:
    """``scored`` (with ``n_words`` and ``score``) with ``rank``.

    ``percent`` of the rows with at least ``least_words`` words, rounded down, are drawn;
    ``rank`` counts them from 1, the highest score first, ties by id, rows without one
    last. It is null for all others. All columns are sorted along, so leave out what
    isn't needed.
    """
    held = settled(scored, "scored").withColumn("short", F.col("n_words") < least_words)
    placed = numbered(held, "place", F.col("short"), F.desc("score"), F.asc_nulls_last(doc_id))
    drawn = held.filter(~F.col("short")).count() * percent // 100
    return placed.withColumn("rank", F.when(F.col("place") < drawn, F.col("place") + 1)).drop("place", "short")


def resampled(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, doc_id: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that are drawn. Options are those of ``with_importance``."""
    scored = with_importance(docs, target, doc_id=doc_id, **options).withColumn("id", F.col("row").getField(doc_id))
    return with_rank(scored, "id", percent, least_words).filter("rank is not null").select("row.*")
