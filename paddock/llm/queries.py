"""The corpus operators applied to the tables of a data folder.

Every function takes the session and the folder that holds the tables, reads them
whole, and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (
    licenses,
    line_dedup,
    mixing,
    nearest,
    periods,
    pieces,
    quality_model,
    quality_rules,
    repeats,
    resampling,
    sharding,
    simhash,
)
from paddock.llm import private_data as private_data_finder


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines each document loses because others repeat them, and a digest of
    what stays."""
    kept = line_dedup.without_repeated_lines(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many bytes each document loses because an earlier place holds the same
    100 bytes, and a digest of what stays."""
    cut = repeats.without_repeats(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    sizes, plan = mixing.mix_plan(_table(spark, sf_dir, "documents"))
    taken = mixing.with_epochs(sizes, plan)
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("epochs")).alias("taken"), "source")


def private_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = private_data_finder.with_private_data(_table(spark, sf_dir, "documents").select("doc_id", "text"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("private", lambda s: s["kind"].isin(*private_data_finder.BASE))

    def count(kind):
        return F.size(F.filter("private", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in private_data_finder.BASE]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("private")).alias("spans"))


def quality_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, distances to the languages' profiles, and the verdict on each document."""
    return quality_rules.with_quality_rules(_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")).drop("text", "lang")


def piece_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's best piece ids, the runner-up, and whether the ids give the text
    back."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    model = pieces.read_model(spark)
    found = pieces.encoded(docs, model, scores=pieces.learnt_scores(docs, model)).drop("text")
    return found.withColumn("n_pieces", F.size("ids").cast("long"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A learned quality score for each document; a third is held out from learning."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    model = quality_model.train(docs, _table(spark, sf_dir, "labels"))
    scored = quality_model.with_quality_score(docs, model)
    return scored.select("doc_id", quality_model.held_out("doc_id").alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth one."""
    vectors = _table(spark, sf_dir, "embeddings")
    return nearest.nearest(vectors, vectors.filter("vec_id % 20 = 0"))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licenses that each document names, if any."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    found = licenses.license_notices(docs, licenses.template_table(spark))
    named = found.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("license", "held"))).alias("licenses"))
    ids = docs.select("doc_id").alias("ids")
    joined = ids.join(named.alias("named"), F.col("ids.doc_id").eqNullSafe(F.col("named.doc_id")), "left")
    return joined.select("ids.doc_id", F.greatest(F.size("licenses"), F.lit(0)).cast("long").alias("n_licenses"), "licenses")


def target_resampling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much each document resembles the benchmark's texts word by word, and the tenth of
    the longer documents that a draw by this resemblance takes, in order."""
    docs, target = _table(spark, sf_dir, "documents").select("doc_id", "text"), _table(spark, sf_dir, "benchmark")
    scored = resampling.with_importance(docs, target, longest=1, buckets=10_000, seed=2024)
    slim = scored.select("row.doc_id", "n_words", "n_features", "weight", "score")
    return resampling.with_rank(slim, "doc_id", percent=10, least_words=20).drop("n_words")


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """For each document, its number of periodic runs, the longest one, and digests of all
    runs and of the text without their repeats."""
    found = periods.with_periodic_runs(docs.select("doc_id", "text"))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    found = found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), F.col("longest.length"), (-F.col("longest.period")).alias("period"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    return found.withColumn("exponent_milli", F.expr("1000 * length div period"))


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's place in 24 shards of equal row counts, in random order."""
    dealt = sharding.sharded(_table(spark, sf_dir, "documents"), shards=24)
    text = F.coalesce("row.text", F.lit(""))
    return dealt.select(
        "row.doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
