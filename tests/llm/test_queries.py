"""Every corpus query and the pipeline on a small folder of tables: columns, types and
digests. All texts are made up."""

import hashlib
import random

import pytest

import corpus_pipeline
from paddock.llm import queries

TEXT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"
SHARED = "This line of more than forty letters stands in many texts."
PASSAGE = (hashlib.sha512(b"one").hexdigest() + hashlib.sha512(b"two").hexdigest())[:150]


def sha(data):
    return hashlib.sha256(data.encode()).hexdigest()


def texts():
    rng = random.Random(1)
    vocabulary = [a + b + c for a in "bdfgklm" for b in "aeiou" for c in ("n", "r", "st")]
    prose = [" ".join(rng.choices(vocabulary, k=90)) for _ in range(60)]
    found = [f"{p}\n{SHARED}\n{i}" if i < 8 else p for i, p in enumerate(prose)]
    found[20] += PASSAGE
    found[21] += PASSAGE
    found[30] = found[31]
    found[40] = "mail ann@example.org from 10.0.0.1"
    return [*found, None, ""]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts())]
    rng = random.Random(2)
    spark.createDataFrame(docs, TEXT_COLUMNS).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(i, texts()[i][:90]) for i in range(5)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    vectors = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(80)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    return path


COLUMNS = {
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    queries.private_data: "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string",
    queries.license_scan: "doc_id bigint, n_licenses bigint",
    queries.piece_encoding: "doc_id bigint, ids array<int>, exact boolean, n_pieces bigint",
    queries.nearest_vectors: "query_id bigint, rank int, vec_id bigint, score double",
    queries.near_duplicate_groups: "doc_id bigint, fingerprint string, component_id bigint",
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.repeated_lines: "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string",
    queries.quality_filter: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
    queries.repeated_passages: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    queries.target_resampling: "doc_id bigint, n_features bigint, weight bigint, score bigint, rank bigint",
    queries.shuffled_shards: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
}


@pytest.mark.parametrize("query", COLUMNS, ids=lambda query: query.__name__)
def test_columns_and_rows(spark, folder, query):
    found = query(spark, folder)
    types = dict(found.dtypes)
    assert {c: types.get(c) for c in (pair.split()[0] for pair in COLUMNS[query].split(", "))} == dict(p.split() for p in COLUMNS[query].split(", "))
    assert found.count() == (4 * 20 if query is queries.nearest_vectors else len(texts()))


def test_digests(spark, folder):
    lines = {r["doc_id"]: (r["n_dropped"], r["kept_sha256"]) for r in queries.repeated_lines(spark, folder).collect()}
    every = {i: t or "" for i, t in enumerate(texts())}
    assert lines == {i: (int(i < 7), sha(t.replace(f"\n{SHARED}", "") if i < 7 else t)) for i, t in every.items()}
    cut = {r["doc_id"]: (r["n_removed"], r["kept_sha256"]) for r in queries.repeated_passages(spark, folder).collect()}
    assert cut[20] == (0, sha(every[20])) and cut[21] == (150, sha(every[21][:-150])) and cut[31] == (len(every[31]), sha(""))
    private = {r["doc_id"]: r for r in queries.private_data(spark, folder).collect()}
    spans = "email:5:20,ip:26:34"
    assert (private[40]["spans"], private[40]["base_sha256"], private[40]["n_email"]) == (spans, sha(spans), 1)
    assert private[60]["base_sha256"] == sha("")


def test_pipeline(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert dict(found.dtypes)["ids"] == "array<int>"
    rows = found.collect()
    assert rows and all(r["exact"] for r in rows) and not {40, 60, 61} & {r["doc_id"] for r in rows}
    assert len({r["doc_id"] for r in rows} & {30, 31}) <= 1
