"""Shards hold every row once, in a seeded random order."""

from collections import Counter

import pytest

from paddock.llm import sharding

SCHEMA = "doc_id long, text string, shard string, slot string, bucket string, `a.b` string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i % 300, f"text {i} " * (i % 40), "s", "t", "b", "d") for i in range(900)]
    rows += [(None, "copy", "s", "t", "b", "d")] * 500 + [(5, None, None, None, None, None), (6, "", "s", "t", "b", "d"), (7, "long " * 20000, "s", "t", "b", "d")]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def places(dealt):
    return sorted((r["shard"], r["slot"]) for r in dealt.select("shard", "slot").collect())


@pytest.mark.parametrize("bucket_bytes", [1 << 12, 1 << 30])
def test_shards_are_even_and_hold_all_rows(docs, bucket_bytes):
    dealt = sharding.sharded(docs, 7, bucket_bytes=bucket_bytes)
    sizes = Counter(shard for shard, _ in places(dealt))
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert places(dealt) == [(shard, slot) for shard in range(7) for slot in range(sizes[shard])]
    assert Counter(tuple(r) for r in dealt.select("row.*").collect()) == Counter(tuple(r) for r in docs.collect())
    copies = Counter(r["shard"] for r in dealt.filter("row.text = 'copy'").collect())
    assert len(copies) == 7 and max(copies.values()) < 120  # 500 over 7 shards


def test_order_follows_the_seed(docs):
    named = docs.filter("doc_id is not null and text is not null").dropDuplicates(["doc_id", "text"])

    def order(seed, parts):
        dealt = sharding.sharded(named.repartition(parts), 5, seed=seed, bucket_bytes=1 << 12)
        return {(r["doc_id"], r["text"]): (r["shard"], r["slot"]) for r in dealt.select("row.doc_id", "row.text", "shard", "slot").collect()}

    first = order(1, 3)
    assert first == order(1, 6) and first != order(2, 3)


def test_fewer_rows_than_shards_and_no_rows(docs):
    assert places(sharding.sharded(docs.filter("text is null"), 9)) == [(0, 0)]
    assert places(sharding.sharded(docs.filter("false"), 9)) == []


def test_written_shards_keep_their_order(spark, docs, tmp_path):
    dealt = sharding.sharded(docs.drop("shard", "slot"), 3)
    sharding.write_shards(dealt, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards" / "shard=1")).select("slot").collect()
    assert sorted(r["slot"] for r in back) == list(range(len(back))) and len(back) in (467, 468)
