"""Personal data in text: patterns propose, checksums confirm, context words score.

Base spans are email addresses, IP addresses, card numbers (Luhn) and phone
numbers, read leftmost and greedily. A number next to another one defeats the
greedy reading, so stricter shapes are read as well: card and phone numbers
that stand alone, bank accounts (mod 97) and national ids. A proposed span
counts if its score, raised by a context word close to it, reaches a bound.

Everything is made of Spark's own functions. NULL text counts as empty and
gives no spans. Positions are code points, the end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.corpus import count_kind, joined_spans, read_corpus_table

FOUND = "array<struct<start:int,end:int,hit:string>>"
NEARBY = 40
LEAST_SCORE = 0.5
CONTEXT_BONUS = 0.3

# Texts with spans are cut into blocks of this many characters, to reach any place quickly.
BLOCK_CHARS = 1024


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _luhn(hit: Column) -> Column:
    """Whether 13 to 19 digits pass the Luhn check."""
    digits = _digits(hit)

    def weighed(char: Column, k: Column) -> Column:
        twice = char.cast("int") * (k % 2 + 1)
        return twice - F.when(twice > 9, 9).otherwise(0)

    weights = F.transform(F.split(F.reverse(digits), ""), weighed)
    total = F.aggregate(weights, F.lit(0), lambda a, b: a + b)
    return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(False)


def _mod_97(hit: Column) -> Column:
    """Whether a bank account number leaves 1 when divided by 97."""
    compact = F.replace(hit, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(compact, 5, 64), F.substring(compact, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        letter = F.ascii(char) - 55
        return F.when(letter >= 10, (rest * 100 + letter) % 97).otherwise(
            (rest * 10 + char.cast("int")) % 97
        )

    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1


def _small_parts(hit: Column) -> Column:
    """Whether no part of a dotted number exceeds 255."""
    part = r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return hit.rlike(rf"^{part}\.{part}\.{part}\.{part}$")


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``hint`` is a cheap test that every text with such a span passes. The
    patterns use possessive repeats and never start inside a run, so their time
    is linear in the text.
    """

    name: str
    pattern: str
    hint: Callable[[Column], Column]
    valid: Callable[[Column], Column]
    score: float
    context: str


def _any(_: Column) -> Column:
    return F.lit(True)


BASE_KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda t: F.contains(t, F.lit("@")),
        _any,
        0.9,
        "mail|contact|write",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda t: t.rlike(r"[0-9]\.[0-9]"),
        _small_parts,
        0.6,
        "ip|address|host|server",
    ),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        lambda t: t.rlike(r"[0-9][0-9\x20-]{11}"),
        _luhn,
        0.8,
        "card|credit|debit|visa|payment",
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda t: F.contains(t, F.lit("+")),
        lambda hit: F.length(_digits(hit)).between(9, 15),
        0.6,
        "phone|tel|call|fax|mobile",
    ),
)

STRICT_KINDS = (
    Kind(
        "card_number",
        r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])",
        lambda t: t.rlike(r"[0-9]{13}|[0-9]{4}[\x20-][0-9]{4}[\x20-]"),
        _luhn,
        0.8,
        "card|credit|debit|visa|payment",
    ),
    Kind(
        "phone_number",
        r"\+[0-9]{1,3}\x20?\(?[0-9]{2,4}\)?[\x20.-]?[0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![0-9])",
        lambda t: F.contains(t, F.lit("+")),
        _any,
        0.6,
        "phone|tel|call|fax|mobile",
    ),
    Kind(
        "bank_account",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        lambda t: t.rlike(r"[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]{4}"),
        _mod_97,
        0.9,
        "iban|bank|account",
    ),
    Kind(
        "national_id",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        lambda t: t.rlike(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        _any,
        0.3,
        "ssn|social|security|tax",
    ),
)
KINDS = (*BASE_KINDS, *STRICT_KINDS)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running totals of an array of counts under ``combine``, such as a sum or ``greatest``.

    Adding to an array copies it. The totals are therefore taken within parts of
    about the square root of the array's length, and then carried from part to part.
    """

    def within(part: Column) -> Column:
        none = F.struct(F.lit(0).alias("last"), F.array().cast("array<int>").alias("all"))

        def step(acc: Column, value: Column) -> Column:
            total = combine(acc["last"], value)
            return F.struct(total.alias("last"), F.concat(acc["all"], F.array(total)).alias("all"))

        return F.aggregate(part, none, step)

    def carried(acc: Column, part: Column) -> Column:
        moved = F.transform(part["all"], lambda total: combine(acc["last"], total))
        last = combine(acc["last"], part["last"])
        return F.struct(last.alias("last"), F.concat(acc["all"], F.array(moved)).alias("all"))

    width = F.greatest(F.ceil(F.sqrt(F.size(values))), F.lit(1)).cast("int")
    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), width)
    parts = F.transform(starts, lambda start: within(F.slice(values, start, width)))
    none = F.struct(F.lit(0).alias("last"), F.array().cast("array<array<int>>").alias("all"))
    return F.aggregate(parts, none, carried, lambda acc: F.flatten(acc["all"]))


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern with their places.

    Spark gives the matched texts and the texts between them; their running
    length gives the places.
    """
    pieces = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, hit: F.struct((F.length(gap) + F.length(hit)).alias("size"), hit.alias("hit")),
    )

    def placed(hits: Column) -> Column:
        ends = running(F.transform(hits, lambda h: h["size"]), lambda a, b: a + b)
        return F.zip_with(
            ends,
            hits,
            lambda end, h: F.struct(
                (end - F.length(h["hit"])).alias("start"), end.alias("end"), h["hit"].alias("hit")
            ),
        )

    return _with(F.filter(pieces, lambda p: p["hit"].isNotNull()), placed)


def _passage(blocks: Column, start: Column, end: Column) -> Column:
    """A part of a text cut into blocks, without counting from the start of the text."""
    first = F.floor(start / BLOCK_CHARS).cast("int")
    held = F.slice(blocks, first + 1, F.floor(end / BLOCK_CHARS).cast("int") - first + 1)
    return F.substring(F.array_join(held, ""), start - first * BLOCK_CHARS + 1, end - start)


def _scored(blocks: Column, found: Column, kind: Kind) -> Column:
    """The valid spans of one kind whose score reaches the bound."""

    def span(s: Column) -> Column:
        before = F.greatest(s["start"] - NEARBY, F.lit(0))
        near = _passage(blocks, before, s["end"] + NEARBY)
        bonus = F.when(near.rlike(rf"(?i)\b(?:{kind.context})"), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(
            F.lit(kind.name).alias("kind"),
            s["start"].alias("start"),
            s["end"].alias("end"),
            F.least(F.lit(kind.score) + bonus, F.lit(1.0)).alias("score"),
        )

    valid = F.filter(found, lambda s: kind.valid(s["hit"]))
    return F.filter(F.transform(valid, span), lambda s: s["score"] >= LEAST_SCORE)


def _with_spans(docs: DataFrame) -> DataFrame:
    """The whole input row as ``row``, its text in blocks, and all spans by kind, then start.

    A text without spans has no blocks.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.struct("*").alias("row"), text.alias("text"))
    proposed = texts.select(
        "row",
        "text",
        *(
            F.when(k.hint(F.col("text")), matches(F.col("text"), k.pattern))
            .otherwise(F.array().cast(FOUND))
            .alias(k.name)
            for k in KINDS
        ),
    )
    proposals = F.greatest(*(F.size(k.name) for k in KINDS))
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))
    blocks = F.when(proposals > 0, blocks).otherwise(F.array().cast("array<string>"))
    proposed = proposed.select("row", blocks.alias("blocks"), *(k.name for k in KINDS))
    spans = F.concat(
        *(
            F.when(F.size(k.name) > 0, _scored(F.col("blocks"), F.col(k.name), k)).otherwise(
                F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
            )
            for k in KINDS
        )
    )
    return proposed.select("row", "blocks", spans.alias("spans"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``: every span with its kind, place and score."""
    return _with_spans(docs).select("row.doc_id", "spans")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The rows with each span replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans are masked together under the name of the first. Other
    columns stay; a column ``n_chars`` is brought in line with the new text.
    NULL text stays NULL.
    """
    found = _with_spans(docs)
    blocks = F.col("blocks")
    ordered = F.array_sort(
        F.transform(
            "spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"])
        )
    )

    def cleaned(spans: Column) -> Column:
        reached = running(F.transform(spans, lambda s: s["end"]), F.greatest)
        before = F.concat(F.array(F.lit(0)), reached)

        def piece(s: Column, at: Column) -> Column:
            mask = F.concat(_passage(blocks, at, s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))
            return F.when(s["start"] >= at, mask).otherwise("")

        masked = F.zip_with(spans, F.slice(before, 1, F.size(spans)), piece)
        rest = _passage(blocks, F.element_at(before, -1), F.length(F.col("row.text").cast("string")))
        return F.concat(F.array_join(masked, ""), rest)

    masked = _with(ordered, cleaned)
    clean = found.select(
        "row", F.when(F.size("spans") > 0, masked).otherwise(F.col("row.text")).alias("clean")
    )
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return clean.select(
        *(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns)
    )


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts of the base kinds, and all spans."""
    found = find_personal_data(read_corpus_table(spark, folder, "documents"))
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["kind"].isin(*(k.name for k in BASE_KINDS)))
    return found.select(
        "doc_id",
        *(count_kind(spans, k.name).alias(f"n_{k.name}") for k in BASE_KINDS),
        F.sha2(joined_spans(base).cast("binary"), 256).alias("base_sha256"),
        joined_spans(spans).alias("spans"),
    )
