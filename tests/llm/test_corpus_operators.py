"""Corpus operators against plain versions of the same rules, on small invented texts."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paddock.llm import licenses, line_dedup, mixing, nearest, pieces, private_data, quality_model, quality_rules, repeats, simhash
from paddock.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, keep string, line string, size string, _row string, row string, `a.b` string"
VOCABULARY = ["stone", "river", "Of", "and", "the", "cold", "lamp", "é", "walks", "under", "a", "bright", "moon"]


def texts():
    """Invented prose with copies, near copies, shared lines and odd cases."""
    rng = random.Random(3)

    def prose(n):
        return " ".join(rng.choice(VOCABULARY) for _ in range(n))

    shared = "This line of more than forty letters stands in many texts."
    base = prose(150)
    found = [None, "", " \n\t", "one", "x" * 5000, base, base, base.replace("river", "lake", 1), prose(60) + "\n" + prose(60)]
    found += [f"{prose(40)}\n  {shared.upper() if i % 2 else shared} \n{prose(30)}" for i in range(7)]
    found += [base[20:400] + prose(20), prose(30) + base[100:700], "ab " * 300]
    return found


@pytest.fixture(scope="module")
def docs(spark):
    """Columns that the operators use inside, too, must do no harm."""
    rows = [(i, t, "en" if i % 3 else None, (None, "b", "a")[i % 3], "k", "l", "s", "r", "w", "d") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def joined(links, nodes):
    """Smallest node reachable over links, by repeated passes."""
    least = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_components(spark):
    rng = random.Random(1)
    links = [(rng.randrange(80), rng.randrange(80)) for _ in range(60)] + [(100 + i, 101 + i) for i in range(30)]
    df = spark.createDataFrame([*links, (5, None), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in components(df).collect()}
    least = joined(links, {n for link in links for n in link})
    assert all(got.get(n, n) == c for n, c in least.items())


def test_near_duplicates(docs, empty):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: r["fingerprint"] & (2**64 - 1) for i, r in got.items()}
    links = [(a, b) for a in prints for b in prints if a < b and bin(prints[a] ^ prints[b]).count("1") <= 3]
    assert {i: r["component_id"] for i, r in got.items()} == joined(links, prints)
    assert prints[0] == prints[1] == 0 and got[6]["component_id"] == 5
    assert simhash.near_duplicates(empty).count() == 0


def test_one_row_of_each_group_of_near_copies_stays(spark):
    """Also where rows are repeated, share an id, or have none."""
    one, two, three, four = (" ".join(random.Random(seed).choices(VOCABULARY, k=150)) for seed in range(4))
    rows = [(1, one), (1, one), (2, one), (None, one), (1, two), (None, three), (None, three), (5, four), (4, four), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter(tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect())
    assert got == Counter([(1, one), (1, two), (None, three), (4, four), (None, None)])


def test_documents_without_an_id_link_others(spark):
    """Two texts that are too far apart to link, and one without an id between them."""
    base = random.Random(11).choices(VOCABULARY, k=400)
    mark = simhash.fingerprint(" ".join(base))

    def away(print_, text):
        return bin(print_ ^ simhash.fingerprint(" ".join(text))).count("1")

    changed = [[*base[:i], "lake", *base[i + 1 :]] for i in range(400)]
    near = [text for text in changed if 0 < away(mark, text) <= 3]
    one, three = next((a, b) for a in near for b in near if away(simhash.fingerprint(" ".join(a)), b) > 3)
    rows = [(1, " ".join(one)), (None, " ".join(base)), (3, " ".join(three)), (None, "alone")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r["doc_id"], r["component_id"]) for r in got) == Counter([(1, 1), (None, 1), (3, 1), (None, None)])


def test_documents_without_an_id_are_drawn_one_by_one(spark):
    rows = [(None, f"w{i} " * 10, "one") for i in range(400)] + [(i, "word " * 10, "two") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = Counter(r["source"] for r in mixing.mixed(docs, weights=(1, 1), share=0.6).collect())
    assert abs(taken["one"] - 150) <= 1 and abs(taken["two"] - 150) <= 1


def test_learnt_scores_keep_common_words_whole(spark):
    """A merge model's own ranks would split them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        raw = file.read()
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices("the quick brown fox jumps over a lazy dog while people are watching".split(), k=80))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = pieces.PieceModel(raw, 1, pieces.learnt_scores(docs, raw, sample=40))
    ours = [next(model.encode([text]))[0].tolist() for _, text in rows]
    theirs = [model.processor.encode(text) for _, text in rows]
    assert sum(map(len, ours)) <= 1.01 * sum(map(len, theirs))
    assert [model.decode(ids) for ids in ours] == [text for _, text in rows]


def test_piece_scores_count_every_text(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        raw = file.read()
    processor = pieces.PieceModel(raw).processor
    texts = ["the  quick\nbrown fox ", " lazy\n\n dogs\tbark", "\n", "", "é \u3000▁x", "watching"]
    docs = spark.range(30_000).selectExpr(f"element_at(array({', '.join(map(repr, texts))}), cast(id % 6 as int) + 1) as text")
    counts = np.full(processor.get_piece_size(), 0.01)
    for piece, n in Counter(i for text in texts for i in processor.encode(text)).items():
        counts[piece] = n * 5000
    assert np.allclose(pieces.learnt_scores(docs, raw), np.log(counts / counts.sum()))


@pytest.mark.parametrize("lines", [True, False])
def test_words_keep_the_blanks_before_them(lines):
    """Whether words are marked or searched, which depends on double blanks in the text."""
    word = re.compile(r"\n| *[^ \n]+| +" if lines else r" *[^ ]+| +")
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab \n\0", weights, k=rng.randrange(12))) for weights in ([5, 5, 2, 1, 0], [3, 3, 3, 3, 1]) for _ in range(2000)]
    split = pieces.word_splitter(" ", lines)
    assert all(split(text) == word.findall(text) for text in texts)


@pytest.mark.parametrize("crowded", [5, 1000])
def test_dense_fingerprints_are_linked_whole(spark, crowded):
    """Many fingerprints around few centres, so that runs grow long, or are spread out."""
    rng = random.Random(5)
    marks = set()
    for _ in range(6):
        centre = rng.getrandbits(64)
        marks |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(80)}
    marks = sorted(marks)
    df = spark.createDataFrame([(i, simhash._signed(m)) for i, m in enumerate(marks)], "node long, fingerprint long")
    got = {r["node"]: r["component"] for r in components(simhash._links(df, 3, crowded)).collect()}
    pairs = [(a, b) for a in range(len(marks)) for b in range(a) if bin(marks[a] ^ marks[b]).count("1") <= 3]
    assert all(got.get(n, n) == c for n, c in joined(pairs, range(len(marks))).items())


def test_repeated_lines(docs, empty):
    holders = defaultdict(set)
    rows = list(enumerate(texts()))

    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))

    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    got = {r["doc_id"]: r for r in line_dedup.without_repeated_lines(docs).collect()}
    for i, text in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        assert (got[i]["text"] or "", got[i]["n_lines"], got[i]["n_dropped"]) == ("\n".join(stay), len(lines), len(lines) - len(stay))
        assert got[i]["line"] == "l"
    assert sum(r["n_dropped"] for r in got.values()) == 6
    assert line_dedup.without_repeated_lines(empty).count() == 0


def test_repeated_passages(docs, empty):
    got = {r["doc_id"]: r for r in repeats.without_repeats(docs).collect()}
    seen = set()
    for i, text in enumerate(texts()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(data[at : at + 100])
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert (bytes(got[i]["kept"]), got[i]["n_bytes"], got[i]["n_removed"]) == (kept, len(data), int(gone.sum()))
    assert repeats.without_repeats(empty).count() == 0


def test_texts_without_an_id_are_cut_apart(spark):
    """Only texts that hold the shared passage lose something, and only that passage."""
    own = [hashlib.sha512(str(i).encode()).hexdigest() for i in range(2000)]
    rows = [(None, f"{t}{i}" + f"<{i}>{'shared ' * 20}" * (i % 2)) for i, t in enumerate(own)]
    got = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = Counter(bytes(r["kept"])[:128].decode() for r in got)
    assert left == Counter(own) and all(r["n_removed"] == 0 for r in got if r["n_bytes"] < 140)


def test_many_phrases_under_one_trigger(docs, monkeypatch):
    """The way over the cluster gives what the way in memory gives."""
    def digest():
        return {r["doc_id"]: hashlib.sha256(r["kept"]).hexdigest() for r in repeats.without_repeats(docs).collect()}

    before = digest()
    monkeypatch.setattr(repeats, "FEW_PHRASES", 0)
    assert digest() == before


def test_mix(docs, empty):
    sizes, plan = mixing.mix_plan(docs)
    rows = mixing.with_epochs(sizes, plan).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len(words(t)) for i, t in enumerate(texts())}
    total = sum(r["size"] for r in rows)
    by_source = defaultdict(list)
    for r in rows:
        by_source[r["source"]].append(r)
    assert sum(group[0]["target"] for group in by_source.values()) == pytest.approx(1.5 * total)
    for group in by_source.values():
        assert group[0]["target"] <= 2 * group[0]["source_size"]
        assert abs(sum(r["size"] * r["epochs"] for r in group) - group[0]["target"]) <= max(r["size"] for r in group)
    taken = Counter(r["doc_id"] for r in mixing.mixed(docs).collect())
    assert taken == Counter({r["doc_id"]: r["epochs"] for r in rows if r["epochs"]})
    assert mixing.mixed(empty).count() == 0 and mixing.mixed(docs).columns == docs.columns


def test_private_data(spark, empty):
    """All persons, numbers and addresses are made up."""
    rows = [None, "", "a@b.cd_e@f.gh", "at 10.0.0.255, not 10.0.0.256", "card 4111 1111 1111 1111 or 4111 1111 1111 1112",
            "+1 (555) 010-4477.", "iban DE89 3704 0044 0532 0130 00 ok", "call 555-010-4477", "é 555-010-4477"]
    found = private_data.with_private_data(spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id long, text string"))
    got = {r["doc_id"]: [(s["kind"], rows[r["doc_id"]][s["start"] : s["end"]]) for s in r["private"]] for r in found.collect()}
    assert got == {
        0: [], 1: [], 2: [("email", "a@b.cd"), ("email", "_e@f.gh")], 3: [("ip", "10.0.0.255")], 4: [("card", "4111 1111 1111 1111")],
        5: [("phone", "+1 (555) 010-4477")], 6: [("iban", "DE89 3704 0044 0532 0130 00")], 7: [("local_phone", "555-010-4477")], 8: [],
    }
    assert private_data.with_private_data(empty).count() == 0


def test_words_count_as_nearby_across_other_matches(spark):
    """All numbers are made up."""
    text = "SSN: 123-45-6789, 234-56-7890, 345-67-8901" + " -" * 30 + " 456-78-9012, 567-89-0123 (ssn)" + " -" * 30 + " 678-90-1234"
    private = private_data.with_private_data(spark.createDataFrame([(text,)], "text string")).first()["private"]
    assert [text[s["start"] : s["end"]] for s in private] == ["123-45-6789", "234-56-7890", "345-67-8901", "456-78-9012", "567-89-0123"]


def test_accounts_end_at_their_country_length(spark):
    """Sample numbers from documentation, not real accounts."""
    accounts = ["ES91 2100 0418 4502 0005 1332", "DE89 3704 0044 0532 0130 00", "BE68539007547034", "NO93 8601 1117 947"]
    text = f"{accounts[0]} BIC CAIXESBB {' '.join(accounts[1:])} 12 EUR"
    private = private_data.with_private_data(spark.createDataFrame([(text,)], "text string")).first()["private"]
    assert [text[s["start"] : s["end"]] for s in private if s["kind"] == "iban"] == accounts


def test_running_totals(spark):
    values = [random.Random(2).randrange(9) for _ in range(1000)]
    df = spark.createDataFrame([(values,)], "v array<int>")
    assert df.select(private_data.running_totals(F.col("v"))).first()[0] == np.cumsum(values).tolist()


def test_license_notices(spark, docs, empty):
    filler = " ".join(VOCABULARY * 9)
    rows = [(n, f"{filler} {t.upper()} {filler}") for n, (_, t) in enumerate(licenses.TEMPLATES)] + [(98, filler), (99, None)]
    table = licenses.template_table(spark)
    got = defaultdict(set)
    for r in licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string"), table).collect():
        got[r["doc_id"]].add(r["license"])
    assert all(name in got[n] for n, (name, _) in enumerate(licenses.TEMPLATES))
    assert not got[98] and not got[99]
    assert licenses.license_notices(empty, table).count() == licenses.license_notices(docs, table).count() == 0


def test_a_notice_is_reported_under_its_own_name_only(spark):
    """The standard notices of related licenses, which share most of their words."""
    start = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    end = "General Public License as published by the Free Software Foundation, either version 3 of the License"
    notices = {
        "GPL": start + end, "AGPL": f"{start}Affero {end}", "LGPL": f"{start}Lesser {end}",
        "CC0-1.0": "To the extent possible under law, Ann Example has waived all copyright and related or neighboring rights to this text.",
        "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at example",
    }
    rows = [(i, "moon " * 9 + text + " lamp" * 9) for i, text in enumerate(notices.values())]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string"), licenses.template_table(spark))
    assert sorted((r["doc_id"], r["license"]) for r in found.collect()) == list(enumerate(notices))


def test_secrets_need_a_word_that_names_them(spark):
    """A made-up token."""
    token = hashlib.sha1(b"not a secret").hexdigest()
    rows = [(1, f'token = "{token}"'), (2, f"commit {token} is fine"), (3, f"api key: {token}x")]
    found = private_data.with_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: [(s["kind"], s["end"] - s["start"]) for s in r["private"]] for r in found} == {1: [("secret", 40)], 2: [], 3: []}


def test_quality_rules(docs, empty):
    got = {r["doc_id"]: r for r in quality_rules.with_quality_rules(docs).collect()}
    for i, text in enumerate(texts()):
        own = words(text)
        count = Counter(zip(own, own[1:], own[2:]))
        inside = {k + d for k in range(len(own) - 2) if count[tuple(own[k : k + 3])] > 1 for d in range(3)}
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_repeat_words"]) == (len(own), sum(map(len, own)), len(inside))
        assert got[i]["base_failed"] == (len(own) < 50 or 100 * len(inside) > 50 * len(own))
    assert quality_rules.with_quality_rules(empty).count() == 0


def test_malformed_texts_set_no_standard(spark):
    """Invented prose in two scripts, and symbol runs made up as malformed text: neither a rare
    nor a missing language lets those through, and a rare language keeps its prose."""
    rng = random.Random(8)
    greek = ["και", "το", "ποτάμι", "πέτρα", "φεγγάρι", "κρύο", "λάμπα", "περπατά"]

    def run(words, n=90):
        return " ".join(rng.choice(words) + rng.choice(["", "", "", ","]) for _ in range(n))

    junk = ["".join(rng.choice("#*$%&|<>") for _ in range(6)) for _ in range(500)]
    rows = [(run(VOCABULARY + [f"word{chr(97 + i % 26)}" for i in range(400)]), "en", True) for _ in range(60)]
    rows += [(run(junk), lang, False) for lang in ("en", "en", "xx", None)]
    rows += [(run(greek + [a + b for a in greek for b in greek]), "el", True) for _ in range(3)]
    docs = spark.createDataFrame(rows, "text string, lang string, good boolean")
    got = quality_rules.with_quality_rules(docs).collect()
    assert not any(r["base_failed"] for r in got)
    assert [(r["lang"], r["kept"]) for r in got] == [(r["lang"], r["good"]) for r in got]


def test_texts_without_common_words_fail(spark):
    """Random letters, made up as malformed text, look like prose by their characters alone."""
    rng = random.Random(9)
    rare, junk = (["".join(rng.choices("abcdefghilmnoprstu", k=k)) for _ in range(5000)] for k in (5, 6))

    def prose(n):
        return " ".join(rng.choice(VOCABULARY if rng.random() < 0.35 else rare) for _ in range(n))

    rows = [(prose(120), True) for _ in range(80)] + [(" ".join(rng.sample(junk, 120)), False) for _ in range(3)]
    got = quality_rules.with_quality_rules(spark.createDataFrame(rows, "text string, good boolean").selectExpr("*", "'en' lang")).collect()
    assert [r["kept"] for r in got] == [r["good"] for r in got]
    assert max(r["word_distance"] for r in got) < 0.5


def test_quality_model(spark, docs, empty):
    """Invented labels: texts with symbols are poor. Held-out texts are judged well."""
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice(VOCABULARY) + ("$$" if i % 4 == 0 else "") for _ in range(40))) for i in range(300)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string")
    labels = labelled.select("doc_id", F.when(F.col("doc_id") % 4 == 0, 0).otherwise(1).alias("quality"))
    scored = quality_model.with_quality_score(labelled, quality_model.train(labelled, labels)).filter(quality_model.held_out("doc_id")).collect()
    assert len(scored) > 50 and all((r["score"] >= 0.5) == (r["doc_id"] % 4 != 0) for r in scored)
    untrained = quality_model.train(empty, labels.limit(0))
    assert {r["score"] for r in quality_model.with_quality_score(docs, untrained).collect()} == {0.5}


def test_piece_encoding(spark, docs, empty):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        raw = file.read()
    model = pieces.PieceModel(raw, 3)

    def ways(text):
        if not text:
            return [0.0]
        heads = [(k, model.scores.get(text[:k]) or (model._single(text[0]) if k == 1 else None)) for k in range(1, min(len(text), model.longest) + 1)]
        return [head[0] + rest for k, head in heads if head for rest in ways(text[k:])]

    for text in ("the moon", " a\n é漢"):
        ids, score, others = next(model.encode([text]))
        assert sorted(ways(model.processor.normalize(text)), reverse=True)[:3] == pytest.approx([score, *(s for s, _ in others)])
        assert all(model.decode(pieces.edited(ids.tolist(), edits)) == text for _, edits in others)
    encoded = pieces.encoded(docs, raw)
    assert all(r["exact"] for r in encoded.collect())
    back = {r["doc_id"]: r["text"] for r in pieces.decoded(encoded.drop("text"), raw).collect()}
    assert back == {i: t or "" for i, t in enumerate(texts())}
    assert pieces.encoded(empty, raw).count() == 0


@pytest.mark.parametrize("split", [256, 3])
def test_nearest(spark, split):
    """Also with parts that are cut into cells."""
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 8))
    table = centres[rng.integers(0, 12, 900)] + 0.3 * rng.normal(size=(900, 8))
    table[100:160] = table[100]  # copies of one vector
    odd = [(900, None), (901, []), (902, [0.0] * 8), (903, [1.0, None] * 4), (904, [float("nan")] * 8), (None, [1.0] * 8)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)] + odd, "vec_id long, embedding array<double>")
    rows = nearest.nearest(df, df.filter("vec_id % 20 = 0"), k=10, part_size=100, split=split, sample=400).collect()
    got = defaultdict(dict)
    for r in rows:
        got[r["query_id"]][r["rank"]] = r["vec_id"]
    hits = 0
    for query in range(0, 900, 20):
        scores = nearest.inner_products(np.repeat(table[query : query + 1], 900, 0), table)
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != query][:10]
        hits += len(set(best) & set(got[query].values()))
        assert sorted(got[query]) == list(range(1, 11))
    assert set(got) == set(range(0, 900, 20)) and hits >= 0.9 * 450
    assert nearest.nearest(df.limit(0), df.limit(0)).count() == 0
