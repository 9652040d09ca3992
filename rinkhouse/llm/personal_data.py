"""Personal data in whole texts, with built-in SQL functions only.

Regular expressions propose spans, checksums (Luhn for cards, mod 97 for IBANs)
and value ranges confirm them, and words near a span adjust its score.  E-mail
addresses, IPv4 addresses, cards and phone numbers stay once confirmed; the
other kinds stay only with a score of ``min_score`` or more, so a social
security number needs a word such as "ssn" near it.

Null and empty texts have no spans.  Repeated rows are judged one by one.
Positions are code points from 0, the end exclusive.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Code points before and after a span that are searched for context words.
CONTEXT = 40
#: Code points in a piece of a text, and numbers in a block of a running sum.
PIECE, BLOCK = 1024, 128


@dataclass(frozen=True)
class Kind:
    """``pattern`` proposes, ``valid`` confirms; a match whose context has ``words`` scores ``boost`` more."""

    name: str
    pattern: str
    score: float
    words: str
    always: bool = True
    boost: float = 0.3


#: Countries by the length of their IBANs.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """IBANs in groups of four; the country's length ends them, so that a word or another IBAN after one stays out of it."""

    def rest(length: int) -> str:
        fours, more = divmod(length - 4, 4)
        return rf"(?: ?[A-Z0-9]{{4}}){{{fours}}}" + (rf" ?[A-Z0-9]{{{more}}}" if more else "")

    known = "|".join(rf"(?:{countries})[0-9]{{2}}{rest(length)}(?![A-Za-z0-9])" for length, countries in IBAN_LENGTHS.items())
    other = r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{known}|{other})"


# Look-behinds start a match only where a run of its characters starts, and possessive
# repeats never step back, so long runs without a match cost linear time.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.7, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.6, "ip|address|server|host"),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])", 0.6, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.6, "phone|call|tel|mobile|fax"),
    Kind("iban", _iban_pattern(), 0.6, "iban|account|bank|transfer", False),
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", 0.3, "ssn|social security", False),
)
BASE_KINDS = ("email", "ip", "card", "phone")

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"


def _mod97(iban: Column) -> Column:
    """Whether the letters and digits of an IBAN, its first four last, leave 1 modulo 97."""
    plain = F.replace(iban, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        digit = c.between("0", "9")
        return F.when(digit, rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97

    return F.aggregate(F.split(turned, "(?!^)(?!$)"), F.lit(0), step) == 1


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return _mod97(found) if kind == "iban" else F.lit(True)


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _pieces(text: Column) -> Column:
    """The text in pieces of ``PIECE`` code points, so that a place deep in a long text is reached at once."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))


def _between(pieces: Column, start: Column, end: Column) -> Column:
    """The text from ``start`` to before ``end``."""
    first = F.floor(start / PIECE).cast("int")
    near = F.array_join(F.slice(pieces, first + 1, F.floor(end / PIECE).cast("int") - first + 1), "")
    return F.when(start < end, F.substr(near, start - first * PIECE + 1, end - start)).otherwise("")


def _before(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each whole number, all those before it joined, from 0.

    Totals of blocks stand for what lies before a block, so many matches in one text cost little more than few.
    """

    def joined(some: Column) -> Column:
        return F.aggregate(some, F.lit(0), join)

    def within(block: Column, base: Column) -> Column:
        return F.transform(block, lambda _, i: join(base, joined(F.slice(block, 1, i))))

    def spread(blocks: Column, totals: Column) -> Column:
        return F.flatten(F.transform(blocks, lambda block, k: _bound(joined(F.slice(totals, 1, k)), lambda base: within(block, base))))

    def cut(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(BLOCK))
        return F.transform(starts, lambda start: F.slice(values, start, BLOCK))

    return _bound(_bound(values, cut), lambda blocks: _bound(F.transform(blocks, joined), lambda totals: spread(blocks, totals)))


def _spans(text: Column, order: int, kind: Kind) -> Column:
    """Confirmed spans (start, order, end) of one kind.

    Splitting at the pattern gives the text between its matches, so summing both
    lengths gives each match's place.
    """

    def part(before: Column, match: Column) -> Column:
        valid = match.isNotNull() & _valid(kind.name, match)
        return F.struct(F.length(before).alias("gap"), F.coalesce(F.length(match), F.lit(0)).alias("size"), valid.alias("valid"))

    def span(part: Column, at: Column) -> Column:
        start = at + part["gap"]
        return F.when(part["valid"], F.struct(start.alias("start"), F.lit(order).alias("order"), (start + part["size"]).alias("end")))

    def placed(parts: Column) -> Column:
        return F.zip_with(parts, _before(F.transform(parts, lambda p: p["gap"] + p["size"]), operator.add), span)

    parts = F.zip_with(F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), part)
    return F.array_compact(_bound(parts, placed))


def _scored(spans: Column, pieces: Column) -> Column:
    """The spans with their kind and score."""

    def score(span: Column) -> Column:
        before = _between(pieces, F.greatest(span["start"] - CONTEXT, F.lit(0)), span["start"])
        near = F.concat_ws(" ", before, _between(pieces, span["end"], span["end"] + CONTEXT))
        name, points = F.lit(None).cast("string"), F.lit(None).cast("double")
        for order, kind in enumerate(KINDS):
            own = span["order"] == order
            name = F.when(own, kind.name).otherwise(name)
            boost = F.when(near.rlike(rf"(?i)\b(?:{kind.words})"), kind.boost).otherwise(0.0)
            points = F.when(own, F.lit(kind.score) + boost).otherwise(points)
        return F.struct(span["start"], span["order"], span["end"], name.alias("kind"), points.alias("score"))

    return F.transform(spans, score)


def personal_spans(text: Column, min_score: float = 0.5) -> Column:
    """Array of (start, order, end, kind, score), by start and then in the order of ``KINDS``."""
    text = F.coalesce(text, F.lit(""))
    none = F.array().cast("array<struct<start:int,order:int,end:int>>")
    found = []
    for order, kind in enumerate(KINDS):
        sign = {"email": text.contains("@"), "phone": text.contains("+")}.get(kind.name, text.rlike("[0-9]"))
        found.append(F.when(sign, _spans(text, order, kind)).otherwise(none))

    def pieces(spans: Column) -> Column:
        return F.when(F.size(spans) > 0, _pieces(text)).otherwise(F.array().cast("array<string>"))

    scored = _bound(F.sort_array(F.concat(*found)), lambda spans: _bound(pieces(spans), lambda cut: _scored(spans, cut)))
    always = [order for order, kind in enumerate(KINDS) if kind.always]
    return F.filter(scored, lambda s: s["order"].isin(always) | (s["score"] >= min_score))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span, or run of overlapping spans, replaced by its kind in brackets."""

    def rebuilt(pieces: Column, covered: Column) -> Column:
        def cut(span: Column, at: Column) -> Column:
            new = F.concat(_between(pieces, at, span["start"]), F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(span["start"] >= at, new).otherwise("")

        rest = F.substr(text, F.array_max(F.transform(spans, lambda s: s["end"])) + 1)
        return F.concat(F.array_join(F.zip_with(spans, covered, cut), ""), rest)

    covered = _before(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
    whole = _bound(_pieces(text), lambda pieces: _bound(covered, lambda ends: rebuilt(pieces, ends)))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the count of each base kind, a digest of the base spans, and all spans as text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = docs.select("doc_id", personal_spans(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["order"] < len(BASE_KINDS))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans")
    )
