"""Find personal data in texts.

For each kind a regular expression proposes spans, a validator confirms them (Luhn for
cards, mod 97 for bank accounts, ranges and lengths elsewhere), and words nearby
raise their score. Keys and tokens count as private, too. Spans that reach ``THRESHOLD`` are reported. Everything runs in
built-in functions on one row at a time, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.rows import named

THRESHOLD = 0.5
NEARBY_WORDS = 0.3
# Code points before and after a span in which words count as nearby.
NEARBY = 40
# Code points of the shortest match of any kind (a@b.c).
SHORTEST = 5
BLOCK = 256


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""

    def part(i: Column) -> Column:
        digit = F.substr(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    places = F.sequence(F.lit(1), F.length(digits))
    return F.aggregate(places, F.lit(0), lambda total, i: total + part(i)) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an IBAN (without spaces) has valid check digits."""
    moved = F.concat(F.substr(account, F.lit(5)), F.substr(account, F.lit(1), F.lit(4)))

    def add(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substr(moved, i, F.lit(1)))
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), add) == 1


def _card(match: Column) -> Column:
    digits = _digits(match)
    return F.when(F.length(digits).between(14, 19), luhn(digits)).otherwise(False)


# Countries by the length of their bank account numbers (IBAN).
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Accounts of their country's length, in groups of four or without spaces; for other
    countries, of any length."""

    def account(length: int, countries: str) -> str:
        groups, rest = divmod(length - 4, 4)
        return rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}" + (rf"\x20?[A-Z0-9]{{{rest}}}" if rest else "")

    known = [account(*item) for item in IBAN_LENGTHS.items()]
    other = rf"(?!{'|'.join(IBAN_LENGTHS.values())})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}+(?:\x20?[A-Z0-9]{{1,3}})?"
    return rf"(?<![A-Za-z0-9])(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data. ``hint`` is a cheap test that every text with a match
    passes; ``words`` are those that make a match nearby more likely."""

    name: str
    hint: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    words: str


# Patterns look back to where a run of characters begins, and give nothing back once
# matched, so long runs take linear time. \G lets a match begin where the last one ended.
KINDS = (
    Kind(
        "email", "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True), 0.9, "mail|contact",
    ),
    Kind(
        "ip", r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda match: match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|$)){4}$"), 0.6, "address|server|host",
    ),
    Kind(
        "card", r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]",
        r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,}+",
        _card, 0.8, "card|credit|visa|payment",
    ),
    Kind(
        "phone", r"\+[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_digits(match)).between(10, 15), 0.7, "phone|call|tel|mobile",
    ),
    Kind(
        "iban", r"[A-Z][A-Z][0-9][0-9]",
        _iban_pattern(),
        lambda match: mod97(F.replace(match, F.lit(" "), F.lit(""))), 0.8, "iban|account|bank",
    ),
    Kind(
        "national_id", r"[0-9]-[0-9][0-9]-[0-9]",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000$"), 0.3, "ssn|social security|national id",
    ),
    Kind(
        "local_phone", r"[0-9][\x20.-][0-9]{4}",
        r"(?<![0-9+])(?<![0-9][\x20.()-])(?<![0-9]\)\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
        lambda match: F.lit(True), 0.3, "phone|call|tel|mobile|fax",
    ),
    Kind(
        "secret", "[0-9a-f]{32}",
        r"(?<![0-9A-Za-z])[0-9a-f]{32,128}+(?![0-9A-Za-z])",
        lambda match: match.rlike("[0-9]") & match.rlike("[a-f]"), 0.3, "token|secret|password|passwd|api.?key|access.?key|credential",
    ),
)
BASE = ("email", "ip", "card", "phone")


def running_totals(values: Column) -> Column:
    """Inclusive running sums of an array. Sums are taken within blocks and over
    blocks, so that long arrays don't take quadratic time."""

    def scan(items: Column, start: Column) -> Column:
        return F.aggregate(items, F.array(start), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")), lambda i: F.slice(values, i * BLOCK + 1, BLOCK))
    totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda total, x: total + x))
    starts = scan(totals, F.lit(0))
    return F.flatten(F.transform(F.arrays_zip(blocks.alias("block"), F.slice(starts, 1, F.size(blocks)).alias("start")), lambda b: F.slice(scan(b["block"], b["start"]), 2, BLOCK)))


def _found(order: int, kind: Kind) -> Column:
    """The spans of one kind, from its matches and the texts between them."""
    matches, gaps = F.col(f"_match_{order}"), F.col(f"_gap_{order}")
    steps = F.transform(matches, lambda _, i: F.length(F.get(gaps, i)) + F.when(i > 0, F.length(F.get(matches, i - 1))).otherwise(0))
    # Pieces of a match and a gap, cut to what can count as nearby; so many reach across it.
    reach = NEARBY // SHORTEST + 1
    none = F.lit("")
    before = F.transform(gaps, lambda gap, i: F.right(F.concat(F.coalesce(F.get(matches, i - 1), none), gap), F.lit(NEARBY)))
    after = F.transform(gaps, lambda gap, i: F.left(F.concat(gap, F.coalesce(F.get(matches, i), none)), F.lit(NEARBY)))

    def context(sides: Column) -> Column:
        def both(i: Column) -> Column:
            left = F.array_join(F.slice(sides["before"], F.greatest(i + 2 - reach, F.lit(1)), F.least(i + 1, F.lit(reach))), "")
            right = F.array_join(F.slice(sides["after"], i + 2, F.lit(reach)), "")
            return F.lower(F.concat(F.right(left, F.lit(NEARBY)), F.lit(" "), F.left(right, F.lit(NEARBY))))

        return F.transform(matches, lambda _, i: both(i))

    # Bound to a name, so that the pieces are cut once and not for each match.
    around = F.get(F.transform(F.array(F.struct(before.alias("before"), after.alias("after"))), context), F.lit(0))
    zipped = F.arrays_zip(matches.alias("match"), running_totals(steps).alias("start"), around.alias("around"))

    def span(z: Column) -> Column:
        nearby = F.when(z["around"].rlike(rf"\b(?:{kind.words})"), NEARBY_WORDS).otherwise(0.0)
        return F.struct(
            z["start"].alias("start"), F.lit(order).alias("order"), (z["start"] + F.length(z["match"])).alias("end"),
            F.lit(kind.name).alias("kind"), F.when(kind.valid(z["match"]), F.lit(kind.score) + nearby).otherwise(0.0).alias("score"),
        )

    return F.when(F.size(matches) > 0, F.filter(F.transform(zipped, span), lambda s: s["score"] >= THRESHOLD))


def with_private_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column ``private``: an array of ``start, order, end, kind, score``.

    Positions count code points from 0, ends are exclusive, and the array is sorted by
    start, then kind in the order of ``KINDS``. Kinds are searched separately, so
    spans of different kinds may overlap. Missing and empty texts have an empty array.
    A column ``private`` of the input is replaced.
    """
    columns = [c for c in docs.columns if c != "private"]
    rows = docs.select(F.struct(*map(named, columns)).alias("_row"), F.coalesce(named(text), F.lit("")).alias("_text"))
    searched = rows.select(
        "_row",
        *[F.when(F.col("_text").rlike(k.hint), F.regexp_extract_all("_text", F.lit(k.pattern), F.lit(0))).alias(f"_match_{i}") for i, k in enumerate(KINDS)],
        *[F.when(F.col("_text").rlike(k.hint), F.split("_text", k.pattern, -1)).alias(f"_gap_{i}") for i, k in enumerate(KINDS)],
    )
    none = F.expr("cast(array() as array<struct<start:int,order:int,end:int,kind:string,score:double>>)")
    found = F.sort_array(F.flatten(F.array(*[F.coalesce(_found(i, k), none) for i, k in enumerate(KINDS)])))
    return searched.select("_row", found.alias("private")).select("_row.*", "private")
