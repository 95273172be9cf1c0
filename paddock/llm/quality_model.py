"""A learned quality score: an additive model with pairwise interactions.

A text is described by a few counts and shares. Each feature is cut into bins, and a
lookup table gives every bin a number. The tables are learned by cyclic boosting: one
feature after another, a shallow tree is fitted to what the model still gets wrong and
its steps are added to the feature's table. Pairs of features that explain most of the
rest get a table of their own. A score is a sum of table entries.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.rows import named
from paddock.llm.words import utf8

FEATURES = (
    "words", "word_length", "distinct_words", "upper", "digits", "symbols", "stops",
    "exclamations", "other_bytes", "repeated_lines", "compression",
)
_GROUPS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "symbols": b"#*$%&|<>=+/\\@^_`~[]{}",
    "stops": b".,;:'\"?()-", "exclamations": b"!", "other_bytes": bytes(range(128, 256)),
}
ROUNDS, PAIR_ROUNDS, RATE, PENALTY = 60, 30, 0.2, 5.0


def features(text: str | None) -> tuple[float, ...]:
    """The features of a text, in the order of ``FEATURES``; zeros for an empty one."""
    data = utf8(text)
    words = data.split()
    if not words:
        return (0.0,) * len(FEATURES)
    octets = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    share = {name: octets[list(members)].sum() / len(data) for name, members in _GROUPS.items()}
    lines = [line for line in data.split(b"\n") if line]
    values = {
        "words": np.log1p(len(words)),
        "word_length": sum(map(len, words)) / len(words),
        "distinct_words": len(set(words)) / len(words),
        "repeated_lines": 1 - len(set(lines)) / len(lines),
        "compression": len(zlib.compress(data, 1)) / len(data),
        **share,
    }
    return tuple(float(values[name]) for name in FEATURES)


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """The step for each bin of a table, from a tree that cuts it along its axes."""

    def gain(g, w):
        return g * g / (w + PENALTY)

    total_g, total_w = gradient.sum(), weight.sum()
    best, cut = gain(total_g, total_w) + 1e-9, None
    for axis in range(gradient.ndim if depth else 0):
        others = tuple(a for a in range(gradient.ndim) if a != axis)
        g, w = gradient.sum(others).cumsum()[:-1], weight.sum(others).cumsum()[:-1]
        gains = gain(g, w) + gain(total_g - g, total_w - w)
        if len(gains) and gains.max() > best:
            best, cut = gains.max(), (axis, int(gains.argmax()) + 1)
    if cut is None:
        return np.full(gradient.shape, total_g / (total_w + PENALTY))
    parts = zip(np.split(gradient, [cut[1]], cut[0]), np.split(weight, [cut[1]], cut[0]))
    return np.concatenate([shallow_tree(g, w, depth - 1) for g, w in parts], cut[0])


@dataclass
class AdditiveModel:
    """Bins and tables. ``edges`` holds the inner borders of each feature's bins."""

    start: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)

    def bins(self, rows: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(edges, rows[:, f], side="right") for f, edges in enumerate(self.edges)]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        bins = self.bins(rows) if self.tables else []
        total = np.full(len(rows), self.start)
        for key, table in self.tables.items():
            total += table[tuple(bins[f] for f in key)]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, n_bins: int = 32, n_pairs: int = 5) -> AdditiveModel:
    """Learn a model from features and labels of 0 or 1. With labels of one kind only,
    or none, every score is their smoothed share."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if len(set(labels.tolist())) < 2:
        return model
    model.edges = [np.unique(np.quantile(column, np.linspace(0, 1, n_bins + 1)[1:-1])) for column in rows.T]
    bins = model.bins(rows)
    total = np.full(len(rows), model.start)

    def sums(key: tuple[int, ...], values: np.ndarray) -> np.ndarray:
        shape = tuple(len(model.edges[f]) + 1 for f in key)
        return np.bincount(np.ravel_multi_index(tuple(bins[f] for f in key), shape), values, int(np.prod(shape))).reshape(shape)

    def boost(keys: list[tuple[int, ...]], rounds: int) -> None:
        for _ in range(rounds):
            for key in keys:
                chance = 1 / (1 + np.exp(-total))
                step = RATE * shallow_tree(sums(key, labels - chance), sums(key, chance * (1 - chance)), 2)
                model.tables[key] = model.tables.get(key, 0) + step
                total[:] += step[tuple(bins[f] for f in key)]

    boost([(f,) for f in range(rows.shape[1])], ROUNDS)
    chance = 1 / (1 + np.exp(-total))

    def explained(key: tuple[int, int]) -> float:
        step = shallow_tree(sums(key, labels - chance), sums(key, chance * (1 - chance)), 2)
        return float((step * sums(key, labels - chance)).sum())

    boost(sorted(combinations(range(rows.shape[1]), 2), key=explained, reverse=True)[:n_pairs], PAIR_ROUNDS)
    return model


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from training: a third of them, by id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(True))


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", most_rows: int = 20_000) -> AdditiveModel:
    """Fit a model on labelled documents that are not held out.

    At most ``most_rows`` labels are used, picked by a hash of their id, and one text for each;
    that bounds what reaches the driver (features, not texts). Rows without a label or text
    don't count.
    """
    usable = labels.filter(F.col(label).isin(0, 1) & ~held_out(doc_id)).select(F.col(doc_id).alias("_id"), F.col(label).cast("double").alias("_label"))
    usable = usable.groupBy("_id").agg(F.max("_label").alias("_label")).orderBy(F.xxhash64("_id"), "_id").limit(most_rows)
    rows = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).filter(F.col("_text").isNotNull())
    rows = rows.join(F.broadcast(usable), "_id")  # no more than most_rows ids

    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return pd.Series([list(features(t)) for t in texts], dtype=object)

    sample = rows.select("_id", F.struct("_label", described("_text").alias("_features")).alias("_row"))
    sample = sample.groupBy("_id").agg(F.min("_row").alias("_row")).orderBy("_id").select("_row.*").collect()
    matrix = np.array([row["_features"] for row in sample]).reshape(-1, len(FEATURES))
    return fit(matrix, np.array([row["_label"] for row in sample]))


def with_quality_score(docs: DataFrame, model: AdditiveModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``: how likely a text is of label 1, from 0 to 1. Missing and
    empty texts get the score of a text without words. An existing ``score`` is
    replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = np.array([features(t) for t in texts]).reshape(-1, len(FEATURES))
        return pd.Series(shared.value.score(rows))

    columns = [c for c in docs.columns if c != "score"]
    return docs.select(*map(named, columns), score(named(text)).alias("score"))
