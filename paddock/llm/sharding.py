"""Deal documents into shards of equal size in a random order.

A two-pass external shuffle. The first pass scatters the rows over buckets by a seeded
hash; there are as many buckets as it takes for one to fit in memory. The second pass
reads one bucket at a time, shuffles it (Fisher-Yates) and writes it out. The buckets in
turn are then a random order of the whole table, which is cut into shards whose row counts
differ by one at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.rows import counted_on, named, whole_row
from paddock.session import settled

# Rows that are handed on at once, so that a bucket is not held a third time.
FRAME = 2000


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each bucket, from batches that are sorted by bucket."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        buckets = batch.column(0).to_numpy()
        edges = [0, *(np.flatnonzero(buckets[1:] != buckets[:-1]) + 1).tolist(), len(buckets)]
        for start, stop in zip(edges, edges[1:]):
            if held and stop > start and held[-1].column(0)[0].as_py() != buckets[start]:
                yield pa.Table.from_batches(held)
                held = []
            if stop > start:
                held.append(batch.slice(start, stop - start))
    if held:
        yield pa.Table.from_batches(held)


def _shuffled(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    """Each bucket's rows in random order, with their ``place`` in it."""
    for table in _whole_buckets(batches):
        order = np.random.default_rng([seed, table.column(0)[0].as_py()]).permutation(len(table))
        for start in range(0, len(order), FRAME):
            part = table.take(order[start : start + FRAME]).combine_chunks()
            places = pa.array(np.arange(start, start + len(part)), pa.int64())
            yield from part.set_column(1, "place", places).to_batches()


def sharded(
    docs: DataFrame, shards: int, seed: int = 1, bucket_bytes: int = 32 << 20, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """``row, shard, slot``: each row of ``docs``, its shard, and its place in it from 0.

    A shard's slots have no gaps. With fewer rows than shards, some shards are empty. Rows
    with equal id and text are dealt out by a random number, and may swap places in
    another run; apart from them, the same rows always get the same places. ``bucket_bytes``
    is the text that a bucket holds on average.
    """
    total = docs.agg(F.sum(F.octet_length(named(text).cast("string")))).first()[0] or 0
    n_buckets = max(1, -(-total // bucket_bytes))
    draw = F.xxhash64(named(doc_id), named(text), F.lit(seed))
    # Rows without an id may all be copies of one text, which must not end up together.
    draw = F.when(named(doc_id).isNull(), F.xxhash64(draw, F.monotonically_increasing_id())).otherwise(draw)
    scattered = docs.select(F.pmod(draw, F.lit(n_buckets)).alias("bucket"), draw.alias("place"), whole_row(docs).alias("row"))
    scattered = scattered.repartition(n_buckets, "bucket").sortWithinPartitions("bucket", "place")
    shuffled = settled(scattered.mapInArrow(lambda batches: _shuffled(batches, seed), scattered.schema), "buckets")
    placed = counted_on(shuffled, "bucket", "place", "at")
    n = max(1, shuffled.count())
    shard = F.expr(f"at * {shards} div {n}")
    first = F.expr(f"(shard * {n} + {shards - 1}) div {shards}")  # the least place that falls into the shard
    return placed.withColumn("shard", shard).select("row", F.col("shard").cast("int").alias("shard"), (F.col("at") - first).alias("slot"))


def write_shards(dealt: DataFrame, folder: str) -> None:
    """Write the result of ``sharded`` as Parquet with a folder ``shard=N`` for each shard,
    whose rows have their columns and ``slot``. The folder must not exist yet."""
    rows = dealt.select("row.*", "slot", "shard")
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
