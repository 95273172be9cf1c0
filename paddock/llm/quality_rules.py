"""Rules that keep well-formed documents.

Simple counts come first: documents that are too short or mostly repeat themselves
fail. The others are compared with reference profiles of their language by
Jensen-Shannon distance: how characters divide into classes, and how often common
words occur. The profiles are counted over all documents that pass the simple counts. A
document that is far from its own language's profile fails, and so does one that has
next to none of its common words. Histograms of few words say little, so each comparison
has a minimum length.

A language with few documents has no profile, or a handful of malformed ones would set
their own standard. Its documents are compared by character classes alone, with the
letters of all scripts as one class, and pass if they are near any language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from paddock.llm.rows import named
from paddock.llm.words import utf8
from paddock.session import settled

SYMBOLS = "#*$%&|<>"
CLASSES = ("lower", "upper", "digit", "blank", "stop", "symbol", "other")
RULES = T.StructType()
for _name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"):
    RULES = RULES.add(_name, T.LongType())
RULES = RULES.add("class_distance", T.DoubleType()).add("word_distance", T.DoubleType())
RULES = RULES.add("common_words", T.DoubleType())
# Common words that a text must lead one to expect before a lack of them tells anything.
LEAST_EXPECTED = 10
# Distinct words that a task counts before it passes its counts on.
HELD_WORDS = 400_000


def _byte_classes() -> np.ndarray:
    """The class of each byte; bytes outside ASCII are ``other``."""
    classes = np.full(256, CLASSES.index("other"))
    for name, members in (
        ("lower", b"abcdefghijklmnopqrstuvwxyz"), ("upper", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), ("digit", b"0123456789"),
        ("blank", b" \t\n\x0b\x0c\r"), ("stop", b".,;:'\"!?()-"), ("symbol", b"#*$%&|<>=+/\\@^_`~[]{}"),
    ):
        classes[list(members)] = CLASSES.index(name)
    return classes


BYTE_CLASS = _byte_classes()


def class_counts(data: bytes) -> np.ndarray:
    """How many bytes of each class a text has."""
    octets = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    return np.bincount(BYTE_CLASS, octets, len(CLASSES))


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Number of words inside windows that occur twice or more in the text."""
    if len(words) <= window:
        return 0
    codes = pd.factorize(np.array(words, object))[0].astype(np.int64)
    keys = codes[: len(codes) - window + 1]
    for step in range(1, window):  # numbers stay below the number of windows squared
        keys = pd.factorize(keys * (len(codes) + 1) + codes[step : len(codes) - window + 1 + step])[0]
    twice = np.bincount(keys)[keys] > 1
    covered = np.zeros(len(codes), bool)
    for step in range(window):
        covered[step : step + len(twice)] |= twice
    return int(covered.sum())


def repeated_lines(data: bytes) -> int:
    """Number of lines with a word that equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Distance (0 to 1) between histograms in the last axis; 1 if one is empty."""
    total_p, total_q = p.sum(-1, keepdims=True), q.sum(-1, keepdims=True)
    p, q = p / np.maximum(total_p, 1), q / np.maximum(total_q, 1)
    middle = np.maximum((p + q) / 2, 1e-300)

    def part(x: np.ndarray) -> np.ndarray:
        return (x * np.log2(np.maximum(x, 1e-300) / middle)).sum(-1)

    distance = np.sqrt(np.clip((part(p) + part(q)) / 2, 0, 1))
    return np.where((total_p[..., 0] == 0) | (total_q[..., 0] == 0), 1.0, distance)


def any_script(counts: np.ndarray) -> np.ndarray:
    """Class counts with the letters of all scripts in the first class."""
    letters = [CLASSES.index(name) for name in ("lower", "upper", "other")]
    folded = counts.copy()
    folded[..., letters] = 0
    folded[..., letters[0]] = counts[..., letters].sum(-1)
    return folded


def _counted(batches: Iterator[pa.RecordBatch], fewest_words: int, most_repeated: float) -> Iterator[pa.RecordBatch]:
    """Texts that pass the simple counts, their words and character classes by language,
    added up inside the task."""

    def rows(words: dict, classes: dict, texts: Counter) -> pa.RecordBatch:
        flat = [(lang, "word", word.decode("utf-8", "replace"), n) for lang, count in words.items() for word, n in count.items()]
        flat += [(lang, "class", name, int(n)) for lang, count in classes.items() for name, n in zip(CLASSES, count)]
        flat += [(lang, "words", "", sum(count.values())) for lang, count in words.items()]
        flat += [(lang, "texts", "", n) for lang, n in texts.items()]
        columns = zip(*flat) if flat else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string()] * 3 + [pa.int64()])], names=["lang", "part", "name", "n"])

    words: dict = {}
    classes: dict = {}
    texts: Counter = Counter()
    for batch in batches:
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            data = utf8(text)
            own = data.split()
            if len(own) < fewest_words or repeated_words(own) > most_repeated * len(own):
                continue
            texts[lang] += 1
            words.setdefault(lang, Counter()).update(own)
            classes[lang] = classes.get(lang, 0) + class_counts(data)
            if sum(map(len, words.values())) > HELD_WORDS:
                yield rows(words, classes, texts)
                words, classes, texts = {}, {}, Counter()
    yield rows(words, classes, texts)


@dataclass(frozen=True)
class Profiles:
    """References of the languages in ``langs``, which gives their places: class histograms,
    the common words of any language, and their histograms with all other words in the
    last place."""

    langs: dict[str | None, int]
    classes: np.ndarray
    common: dict[bytes, int]
    words: np.ndarray


def language_profiles(
    docs: DataFrame, text: str = "text", lang: str = "lang", n_common: int = 100, fewest_words: int = 50, most_repeated: float = 0.5,
    least_texts: int = 20, least_words: int = 2000,
) -> Profiles:
    """Count the profiles over all documents that pass the simple counts.

    Languages with fewer than ``least_texts`` such documents or ``least_words`` words in
    them get no profile.
    What reaches the driver is ``n_common`` words and seven classes for each language.
    Documents without a language form one of their own.
    """
    counts = docs.select(named(lang).cast("string").alias("lang"), named(text)).mapInArrow(
        lambda batches: _counted(batches, fewest_words, most_repeated), "lang string, part string, name string, n long"
    )
    totals = counts.groupBy("lang", "part", "name").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang", "part").orderBy(F.desc("n"), "name"))
    totals = settled(totals, "profile_counts")
    large = totals.groupBy(F.col("lang").alias("name")).agg(*[F.max(F.when(F.col("part") == part, F.col("n"))).alias(part) for part in ("texts", "words")])
    large = large.filter((F.col("texts") >= least_texts) & (F.col("words") >= least_words))
    totals = totals.join(large.select(F.col("name").alias("_name")), F.col("lang").eqNullSafe(F.col("_name")), "left_semi")
    top = totals.withColumn("rank", rank).filter(F.col("rank") <= n_common).orderBy("lang", "part", "rank").collect()
    langs = {name: i for i, name in enumerate(dict.fromkeys(row["lang"] for row in top))}
    common = {word: i for i, word in enumerate(sorted({row["name"].encode() for row in top if row["part"] == "word"}))}
    classes, words = np.zeros((len(langs), len(CLASSES))), np.zeros((len(langs), len(common) + 1))
    for row in top:
        at = langs[row["lang"]]
        if row["part"] == "class":
            classes[at, CLASSES.index(row["name"])] = row["n"]
        elif row["part"] == "word":
            words[at, common[row["name"].encode()]] = row["n"]
            words[at, -1] -= row["n"]
        elif row["part"] == "words":
            words[at, -1] += row["n"]
    return Profiles(langs, classes, common, words)


def distances(data: bytes, words: list[bytes], lang: str | None, profiles: Profiles) -> tuple[float | None, float | None, float | None]:
    """How far a text's classes and words are from its language's profile, and how many
    common words it has for each that its language has in as many words. Without a profile,
    the classes are compared with all others, and the words with none."""
    if not profiles.langs:
        return None, None, None
    at = profiles.langs.get(lang)
    if at is None:
        return float(jensen_shannon(any_script(class_counts(data)), any_script(profiles.classes)).min()), None, None
    histogram = np.zeros(len(profiles.common) + 1)
    for word, n in Counter(words).items():
        histogram[profiles.common.get(word, -1)] += n
    usual = profiles.words[at]
    expected = len(words) * usual[:-1].sum() / max(1, usual.sum())
    common = float(histogram[:-1][usual[:-1] > 0].sum() / expected) if expected >= LEAST_EXPECTED else None
    return float(jensen_shannon(class_counts(data), profiles.classes[at])), float(jensen_shannon(histogram, usual)), common


def measured(texts: pd.Series, langs: pd.Series, profiles: Profiles) -> pd.DataFrame:
    """The counts of each text and its distances."""
    rows = []
    for text, lang in zip(texts, langs):
        data = utf8(text)
        words = data.split()
        blanks = sum(data.count(c) for c in (b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r"))
        symbols = sum(data.count(c.encode()) for c in SYMBOLS)
        rows.append((len(words), len(text or "") - blanks, symbols, repeated_lines(data), repeated_words(words), *distances(data, words, lang, profiles)))
    return pd.DataFrame(rows, columns=RULES.names)


def with_quality_rules(
    docs: DataFrame, text: str = "text", lang: str = "lang", fewest_words: int = 50, most_repeated: float = 0.5,
    class_limit: float = 0.3, word_limit: float = 0.5, word_guard: int = 50, least_common: float = 0.1,
) -> DataFrame:
    """``docs`` with the counts of ``RULES``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``fewest_words`` words, or more than ``most_repeated`` of
    them in repeated three-word windows. ``kept``: passed that, and lies within
    ``class_limit`` of its language's character classes and, from ``word_guard`` words on,
    within ``word_limit`` of its language's common words and has at least ``least_common``
    times as many of them as usual. A figure is null, and rejects nothing, where no profile
    can be compared or the text is too short for it. Missing and empty texts fail. Existing columns
    of the new names are replaced.
    """
    spark = docs.sparkSession
    profiles = spark.sparkContext.broadcast(language_profiles(docs, text, lang, fewest_words=fewest_words, most_repeated=most_repeated))

    @F.pandas_udf(RULES)
    def rules(texts: pd.Series, langs: pd.Series) -> pd.DataFrame:
        return measured(texts, langs, profiles.value)

    new = {*RULES.names, "base_failed", "kept"}
    columns = [c for c in docs.columns if c not in new]
    packed = docs.select(F.struct(*map(named, columns)).alias("row"), rules(named(text), named(lang).cast("string")).alias("found"))
    found = packed.select("row.*", "found.*")
    failed = (F.col("n_words") < fewest_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    far = (F.col("class_distance") > class_limit) | ((F.col("word_distance") > word_limit) & (F.col("n_words") >= word_guard)) | (F.col("common_words") < least_common)
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & ~F.coalesce(far, F.lit(False)))
