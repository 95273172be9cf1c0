"""Mix sources to target weights, repeating small sources only so often.

Each source is owed a share of the mix by its weight, but may be repeated at most
``most_epochs`` times. Shares above that are clamped, and what they leave over is
dealt to the other sources by weight until no share is too large (capped
water-filling). A source then contributes whole repetitions of every document, and a
seeded random part of them once more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paddock.llm.rows import named, whole_row
from paddock.llm.words import WORD
from paddock.session import settled


def word_count(text: str | Column) -> Column:
    """Number of words of a text; 0 for a missing one."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ranked_weights(sources: DataFrame, weights: Sequence[int]) -> DataFrame:
    """``sources`` with their ``rank`` by name (in code point order, null last) and
    a ``weight``: the given ones in turn. This orders one row per source."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    turn = ((F.col("rank") - 1) % len(weights) + 1).cast("int")
    return sources.withColumn("rank", rank).withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))


def water_filled(sources: DataFrame, share: float, most_epochs: int) -> DataFrame:
    """``sources`` (``source_size``, ``weight``) with a ``target``.

    All targets add up to ``share`` times all sizes, or to every source's limit if
    that is less. Sums are exact integers, so reruns agree to the last bit.
    """
    limit = F.col("source_size") * most_epochs
    level, clamped = None, None
    while True:
        # A source is clamped once its share at the present level exceeds its limit.
        over = F.lit(False) if level is None else F.col("weight") * level >= limit
        row = sources.agg(
            F.sum("source_size").alias("size"),
            F.sum(F.when(over, limit)).alias("full"),
            F.sum(F.when(~over, F.col("weight"))).alias("weight"),
            F.count_if(over).alias("clamped"),
        ).first()
        if not row["weight"] or row["clamped"] == clamped:
            break
        level, clamped = (share * row["size"] - (row["full"] or 0)) / row["weight"], row["clamped"]
    target = limit if level is None else F.least(F.col("weight") * F.lit(float(level)), limit)
    return sources.withColumn("target", target.cast("double"))


def _draw(doc_id: str, text: str, seed: int) -> Column:
    """A document's place in the seeded shuffle: 53 bits."""
    return F.shiftrightunsigned(F.xxhash64(named(doc_id), named(text), F.lit(seed)), 11)


def mix_plan(
    docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most_epochs: int = 2, seed: int = 1,
    doc_id: str = "doc_id", text: str = "text", source: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """The sizes of all documents, and what to take of each source.

    The first table has ``doc_id, source, size, draw``. The second has a row per source:
    ``source, source_size, target``, and ``whole`` and ``cut``: every document is
    taken ``whole`` times, and once more if its draw is at most ``cut``. The cut is where
    the words in shuffled order come closest to the fractional part, so each source
    lands within one document of its target.

    To find it, draws are dealt into about as many slots as a slot has documents.
    Words are summed over slots first, and only the slot with the cut is ordered, so
    no task sees a whole source.
    """
    sizes = docs.select(named(doc_id).alias("doc_id"), named(source).alias("source"), word_count(named(text)).alias("size"), _draw(doc_id, text, seed).alias("draw"))
    sizes = settled(sizes, "sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    weighed = settled(ranked_weights(totals, weights), "weights")
    plan = water_filled(weighed, share, most_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = plan.withColumn("whole", whole.cast("int")).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    plan = plan.withColumn("width", F.ceil(F.lit(float(1 << 53)) / F.ceil(F.sqrt("n"))))

    dealt = sizes.join(plan.select(F.col("source").alias("_name"), "rank", "rest", "width"), F.col("source").eqNullSafe(F.col("_name")))
    dealt = dealt.select("rank", "rest", "width", "draw", "size", F.expr("draw div width").alias("slot"))
    slots = dealt.groupBy("rank", "slot", "rest", "width").agg(F.sum("size").alias("words"))
    slots = slots.withColumn("need", F.col("rest") - F.sum("words").over(Window.partitionBy("rank").orderBy("slot")) + F.col("words"))
    border = slots.filter("need > 0 and need <= words").select("rank", "slot", "need", (F.col("slot") * F.col("width") - 1).alias("below"))
    inside = dealt.join(border, ["rank", "slot"]).groupBy("rank", "need", "below", "draw").agg(F.sum("size").alias("words"))
    middle = F.sum("words").over(Window.partitionBy("rank").orderBy("draw")) - F.col("words") / 2
    inside = inside.withColumn("taken", middle <= F.col("need"))
    cuts = inside.groupBy("rank").agg(F.coalesce(F.max(F.when(F.col("taken"), F.col("draw"))), F.max("below")).alias("cut"))
    plan = plan.join(cuts, "rank", "left").select("source", "source_size", "target", "whole", F.coalesce("cut", F.lit(-1)).alias("cut"))
    return sizes, settled(plan, "plan")


def with_epochs(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` (with ``source`` and ``draw``) and the plan's ``source_size``, ``target``,
    and ``epochs``: how often the mix takes each row."""
    owed = plan.withColumnRenamed("source", "_name")
    epochs = F.col("whole") + F.when(F.col("draw") <= F.col("cut"), 1).otherwise(0)
    joined = rows.join(owed, F.col("source").eqNullSafe(F.col("_name")))
    return joined.withColumn("epochs", epochs).drop("_name", "whole", "cut", "draw")


def mixed(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken.

    Options are those of ``mix_plan``. A missing text has no words; a missing source is
    a source of its own; a source without words is not taken. Rows that share id
    and text share their place in the shuffle, so they are taken or left together. Columns keep
    their names and order, whatever they are called.
    """
    _, plan = mix_plan(docs, doc_id=doc_id, text=text, source=source, **options)
    rows = docs.select(whole_row(docs).alias("_row"), named(source).alias("source"), _draw(doc_id, text, options.get("seed", 1)).alias("draw"))
    taken = with_epochs(rows, plan).filter("epochs > 0")
    return taken.select("_row", F.explode(F.sequence(F.lit(1), "epochs"))).select("_row.*")
