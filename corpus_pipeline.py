"""Prepare a document table for language-model training.

``STAGES`` lists the steps in order. Each takes the session, the documents its
predecessor kept, and the folder with the other tables; all but the last return
documents with the same columns. ``run`` applies them to a folder's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import line_dedup, mixing, pieces, quality_rules, simhash
from paddock.llm.rows import named
from paddock.session import settled


def keep_well_formed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.with_quality_rules(docs).filter("kept").select(*map(named, docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that others repeat; ``n_chars``, if there, follows the text."""
    kept = line_dedup.without_repeated_lines(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*map(named, docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return simhash.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of their sources takes them."""
    return mixing.mixed(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every text, ready for training."""
    model = pieces.read_model(spark)
    found = pieces.encoded(docs, model, scores=pieces.learnt_scores(docs, model))
    return found.select("doc_id", "lang", "source", F.size("ids").alias("n_pieces"), "ids", "score", "others", "exact")


STAGES = [
    ("quality rules", keep_well_formed),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over a folder's documents. Each stage's result is written to the shared
    folder and read again, so a later failure costs one stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
