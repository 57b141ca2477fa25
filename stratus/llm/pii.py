"""Personal data in texts: pattern, then checksum, then context.

Regular expressions propose spans. Email and IP addresses, payment card
numbers and international phone numbers count as soon as their own check
holds. Weaker patterns are scored: a checksum (mod 97 for bank accounts)
or a nearby word such as "phone" lifts them over the threshold.

Positions are in code points, ends exclusive. Null and empty texts have no
spans. Everything runs as SQL expressions in one pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.5
CONTEXT_CHARS = 40

#: The patterns take a run of characters whole (possessive) and start only
#: where a run starts or the last match ended, so that long runs cost linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b"
SOCIAL_SECURITY = r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"
LOCAL_PHONE = r"(?<![0-9+)-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.\x20-])[0-9]{3}[.\x20-][0-9]{4}(?![0-9-])"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_ip(value: Column) -> Column:
    """Every part is at most 255; one too long for an integer is not."""
    return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))


def is_card(value: Column) -> Column:
    """14 to 19 digits with a valid Luhn check digit."""
    return F.length(digits(value)).between(14, 19) & F.call_function("luhn_check", digits(value))


def is_phone(value: Column) -> Column:
    return F.length(digits(value)).between(10, 15)


def is_iban(value: Column) -> Column:
    """The account number, its first four characters moved to the end, is 1 modulo 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))
    values = F.transform(F.split(moved, ""), lambda letter: F.conv(letter, 36, 10).cast("int"))
    remainder = F.aggregate(
        F.filter(values, lambda number: number.isNotNull()),
        F.lit(0),
        lambda total, number: (total * F.when(number > 9, 100).otherwise(10) + number) % 97,
    )
    return F.length(plain).between(15, 34) & (remainder == 1)


SPANS = "array<struct<start:int,end:int,value:string>>"
#: Matches placed by one fold.
BLOCK_MATCHES = 64


@dataclass(frozen=True)
class Kind:
    """A sort of personal data.

    ``check`` must hold. ``score`` is what a checked match is worth by itself;
    a word of ``context`` up to 40 characters before or after it adds
    ``context_score``.
    """

    name: str
    pattern: str
    check: Callable[[Column], Column] = lambda value: F.lit(True)
    score: float = 1.0
    context: str = ""
    context_score: float = 0.3


BASE_KINDS = (Kind("email", EMAIL), Kind("ip", IP, is_ip), Kind("card", CARD, is_card), Kind("phone", PHONE, is_phone))
SCORED_KINDS = (
    Kind("iban", IBAN, is_iban, 0.6, "iban|account|konto|compte|cuenta"),
    Kind("ssn", SOCIAL_SECURITY, score=0.4, context="ssn|social security|tax id"),
    Kind("local_phone", LOCAL_PHONE, score=0.3, context="phone|tel|call|mobile|fax|whatsapp"),
)


def _folded(pieces: Column) -> Column:
    """Places of some matches counted from the first piece, and the length of all pieces in ``at``."""

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["value"])
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")), step)


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as an array of ``(start, end, value)``.

    The texts between the matches give the positions. Adding to an array
    copies it, so matches are placed in blocks and the blocks then moved to
    where they belong; the time taken grows with the number of matches only.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    pieces = F.zip_with(found, gaps, lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
    pieces = F.filter(pieces, lambda piece: piece["value"].isNotNull())

    def blocks(pieces: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.size(pieces) / BLOCK_MATCHES).cast("int"))
        return F.transform(numbers, lambda number: _folded(F.slice(pieces, number * BLOCK_MATCHES + 1, F.lit(BLOCK_MATCHES))))

    def moved(blocks: Column) -> Column:
        ends = F.aggregate(
            blocks, F.array(F.lit(0)), lambda ends, block: F.concat(ends, F.array(F.element_at(ends, -1) + block["at"]))
        )
        return F.flatten(F.zip_with(blocks, F.slice(ends, F.lit(1), F.size(blocks)), lambda block, by: F.transform(block["spans"], lambda span: F.struct(
            (span["start"] + by).alias("start"), (span["end"] + by).alias("end"), span["value"].alias("value")
        ))))

    # One-element arrays bind their element to a name, so that it is computed once and not for every block.
    placed = F.transform(F.transform(F.array(pieces), blocks), moved)[0]
    return F.when(text.rlike(pattern), placed).otherwise(F.array().cast(SPANS))


def _confirmed(text: Column, kind: Kind, order: int) -> Column:
    def accepted(span: Column) -> Column:
        score = F.lit(kind.score)
        if kind.context:
            start = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
            around = F.substr(text, start + 1, span["end"] - start + CONTEXT_CHARS)
            score += F.when(F.lower(around).rlike(rf"\b(?:{kind.context})\b"), kind.context_score).otherwise(0.0)
        return kind.check(span["value"]) & (score >= THRESHOLD)

    return F.transform(
        F.filter(matches(text, kind.pattern), accepted),
        lambda span: F.struct(
            span["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind.name).alias("kind"), span["end"].alias("end")
        ),
    )


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "pii") -> DataFrame:
    """``docs`` with an array of ``(start, order, kind, end)`` in ``into``, by start and kind.

    ``order`` is the kind's place in the list of kinds. A column named
    ``into`` is replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    found = [_confirmed(content, kind, order) for order, kind in enumerate(BASE_KINDS + SCORED_KINDS)]
    return docs.withColumn(into, F.array_sort(F.concat(*found)))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def count_spans(spans: str, kind: str) -> Column:
    """How many of the spans are of a kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")
