"""Importance resampling against a plain version, on small invented texts."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from paddock.llm import resampling

SCHEMA = "doc_id long, text string, rank string, `a.b` string, row string, weight string"


def rows():
    rng = random.Random(4)
    vocabulary = ["Lap", "tyre", "é", "a1", "river", "moon", "ÄRGER", "x" * 300]
    texts = [None, "", " .,;", "one", "Lap-tyre\x00Lap"]
    texts += [rng.choice(" .\n").join(rng.choices(vocabulary, k=rng.randrange(1, 90))) for _ in range(120)]
    return [(i, t, "r", "d", "w", "v") for i, t in enumerate(texts + texts[-6:])]


TARGET = ["lap tyre lap tyre", None, "Moon a1! lap", ""]


def grams(text, longest):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), runs


def plain(docs, target, percent, longest, buckets, seed, least_words):
    """``n_words, n_features, weight, score, rank`` by id, one text at a time."""
    def bucket(run):
        return crc32(run.encode()) % buckets

    counts = Counter(bucket(r) for _, t, *_ in docs for r in grams(t, longest)[1])
    wanted = Counter(bucket(r) for t in target for r in grams(t, longest)[1])
    s_all, t_all = sum(counts.values()), sum(wanted.values())
    found = {}
    for i, text, *_ in docs:
        n_words, runs = grams(text, longest)
        gains = [
            math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((counts[b] + 1) * (t_all + buckets))))
            for b in map(bucket, runs)
        ]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        found[i] = [n_words, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    long = sorted((i for i in found if found[i][0] >= least_words), key=lambda i: (-found[i][3], i))
    for rank, i in enumerate(long[: percent * len(long) // 100], 1):
        found[i][4] = rank
    return found


@pytest.mark.parametrize("longest", [1, 3])
def test_weights_and_draw_equal_a_plain_version(spark, longest):
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(4)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    options, share = dict(longest=longest, buckets=50, seed=9), dict(percent=30, least_words=10)
    scored = resampling.with_importance(docs, target, **options)
    found = resampling.with_rank(scored.withColumn("id", F.col("row.doc_id")), "id", **share).collect()
    got = {r["row"]["doc_id"]: [r["n_words"], r["n_features"], r["weight"], r["score"], r["rank"]] for r in found}
    assert got == plain(rows(), TARGET, **options, **share)
    drawn = resampling.resampled(docs, target, **options, **share)
    assert drawn.columns == docs.columns
    assert {r["doc_id"] for r in drawn.collect()} == {i for i, r in got.items() if r[4]}


def test_rows_without_ids_and_empty_tables(spark):
    many = [(None, " ".join(f"w{i}x{j}" for j in range(25))) for i in range(40)] + [(None, None)]
    docs = spark.createDataFrame(many, "doc_id long, text string")
    nothing = docs.filter("false")
    assert resampling.resampled(docs, nothing, percent=25).count() == 10
    assert resampling.with_importance(docs, docs).count() == 41
    assert resampling.with_importance(nothing, docs).count() == 0
