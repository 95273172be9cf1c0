"""Periodic runs against a plain search, on small invented texts."""

import random

import pytest

from paddock.llm import periods
from paddock.llm.queries import periodic_run_report


def plain_runs(words, least=6, times=4):
    """Every longest stretch for every period; those with a smaller period go."""
    found = []
    for p in range(1, len(words) // times + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            if i > start and i + p - start >= max(least, times * p):
                found.append((start, i + p - start, p))
            i += i == start
    inside = [r for r in found if any(o[2] < r[2] and o[0] <= r[0] and sum(o[:2]) >= sum(r[:2]) for o in found)]
    return sorted((r for r in found if r not in inside), key=lambda r: (r[0], r[2]))


def looping_text(rng):
    words = []
    letters = "abcdefgh"[: rng.randrange(2, 5)]
    while len(words) < rng.randrange(0, 150):
        stretch = rng.choices(letters, k=rng.randrange(1, 14))
        words += (stretch * rng.randrange(1, 9))[: rng.randrange(1, 60)] if rng.random() < 0.5 else stretch[:1]
    return rng.choice([" ", " \n"]).join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    return [None, "", " \t", "a", "é é é é é é", "x x " * 9, *(looping_text(rng) for _ in range(400))] + ["stop " * 5000] * 3


def test_runs_equal_a_plain_search(spark, texts):
    docs = spark.createDataFrame([(i, t, "k", "r") for i, t in enumerate(texts)], "doc_id long, text string, `a.b` string, runs string")
    found = periods.with_periodic_runs(docs.repartition(3))
    assert sorted(found.columns) == ["a.b", "collapsed", "doc_id", "runs", "text"]
    for row in found.collect():
        words = (texts[row["doc_id"]] or "").split(" ") if " " in (texts[row["doc_id"]] or "") else (texts[row["doc_id"]] or "").split()
        words = [w for w in words if w]
        runs = plain_runs(words) if len(words) < 1000 else [(0, 5000, 1)]
        assert [tuple(r) for r in row["runs"]] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_report_of_a_hand_worked_text(spark):
    docs = spark.createDataFrame([(1, "so a b a b a b a b end"), (2, None), (None, "plain")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in periodic_run_report(docs).collect()}
    assert [got[1][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [1, 1, 8, 2, 4000]
    digests = spark.sql("SELECT sha2('1,8,2\\n', 256), sha2('so a b end', 256), sha2('', 256)").first()
    assert (got[1]["runs_sha256"], got[1]["collapsed_sha256"]) == tuple(digests[:2])
    assert got[2]["runs_sha256"] == got[2]["collapsed_sha256"] == digests[2] and got[2]["start"] is None
    assert got[None]["n_runs"] == 0


def test_few_periods_are_refused(spark):
    with pytest.raises(ValueError):
        periods.with_periodic_runs(spark.range(1), "id", times=3)
