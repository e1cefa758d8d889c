"""Find personal data with patterns, checksums and context words, in Spark SQL functions only.

Patterns propose spans, validators confirm them (Luhn for cards, modulo 97 for
bank accounts, number ranges for addresses, digit counts for phones), and words
shortly before a span raise its score. Spans are offsets in code points, end
exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How far before a span, in code points, context words count.
CONTEXT_CHARS = 40
#: Spans below this score are dropped.
MIN_SCORE = 0.5


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: what proposes it, what it scores, and what speaks for it nearby.

    ``needs`` is a text that every match holds, so that texts without it skip the pattern.
    A pattern that looks ahead only passes over ``passes`` code points, and group 1 is what it proposes.
    """

    name: str
    pattern: str
    score: float
    context: str
    needs: str = ""
    passes: int = 0


# The patterns match as their plain forms do, but never retry inside a run of
# characters that has failed, so very long runs take linear time.
KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9, "e-?mail|contact|write to", "@",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.7, "ip|host|server|address", "."),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++", 0.8, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, "phone|tel|call|mobile|fax", "+"),
    # What follows a number may look like more of it, and what precedes it like its start.
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})(?![A-Za-z0-9]))[A-Z]{2}",
        0.8, "iban|account|bank", passes=2,
    ),
    # Without a country prefix, only a context word lifts a number over the threshold.
    Kind("local_phone", r"(?<![0-9+][\x20(.-]|[0-9+])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])", 0.3, "phone|tel|call|mobile|fax"),
)
BASE_KINDS = ("email", "ip", "card", "phone")

_SPANS = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"


def _mod97(iban: Column) -> Column:
    """The account number's remainder: first four characters last, letters as 10 to 35."""
    turned = F.concat(F.substring(iban, 5, 40), F.substring(iban, 1, 4))
    digits = F.transform(
        F.split(turned, ""), lambda c: F.when(c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55)
    )
    return F.aggregate(digits, F.lit(0), lambda r, d: (r * F.when(d > 9, 100).otherwise(10) + d) % 97)


def _account(match: Column) -> Column:
    """The longest valid account number that ``match`` starts with and that ends at a blank or its end, or null."""
    words = F.split(match, " ")
    starts = F.transform(F.sequence(F.array_size(words), F.lit(1), F.lit(-1)), lambda n: F.array_join(F.slice(words, 1, n), " "))

    def valid(start: Column) -> Column:
        plain = F.regexp_replace(start, " ", "")
        return F.length(plain).between(15, 34) & (_mod97(plain) == 1)

    return F.get(F.filter(starts, valid), F.lit(0))


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind, in order: array of struct(start, end, kind, score).

    ``split`` gives the text between the matches, so running lengths give the
    offsets without searching for each match again.
    """
    order = F.lit([k.name for k in KINDS].index(kind.name))
    found = F.zip_with(
        F.split(text, kind.pattern, -1),
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(1 if kind.passes else 0)),
        lambda gap, hit: F.struct(gap.alias("gap"), (_account(hit) if kind.name == "iban" else hit).alias("hit")),
    )
    none = F.array().cast(_SPANS)

    def step(state: Column, x: Column) -> Column:
        start = state["pos"] + F.length(x["gap"])
        end = start + F.length(x["hit"])
        passed = start + kind.passes if kind.passes else F.coalesce(end, start)
        near = F.lower(F.right(x["gap"], F.lit(CONTEXT_CHARS))).rlike(rf"\b(?:{kind.context})\b")
        score = F.lit(kind.score) + F.when(near, 0.3).otherwise(0.0)
        span = F.struct(
            start.alias("start"), order.alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"),
            F.least(score, F.lit(1.0)).alias("score"),
        )
        # The last gap has no match behind it.
        keep = x["hit"].isNotNull() & _valid(kind.name, x["hit"]) & (score >= MIN_SCORE)
        if kind.passes:  # the next search may have started inside the last span
            keep &= start >= F.coalesce(F.try_element_at(state["spans"], F.lit(-1))["end"], F.lit(0))
        return F.struct(
            passed.cast("int").alias("pos"),
            F.when(keep, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).cast(_SPANS).alias("spans"),
        )

    spans = F.aggregate(found, F.struct(F.lit(0).alias("pos"), none.alias("spans")), step, lambda s: s["spans"])
    return F.when(F.contains(text, F.lit(kind.needs)), spans).otherwise(none) if kind.needs else spans


def find_pii(df: DataFrame, text: str = "text", into: str = "pii") -> DataFrame:
    """Add column ``into``: all spans, by start and then kind. A null or empty text has none.

    Other columns, repeated rows and row order stay as they are; a column already
    named ``into`` is replaced. Spans of different kinds may overlap.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return df.withColumn(into, F.array_sort(F.flatten(F.array(*(_spans(whole, kind) for kind in KINDS)))))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(df: DataFrame, text: str = "text", spans: str = "pii") -> DataFrame:
    """Replace every span in ``text`` by its kind in angle brackets; overlapping spans become one.

    A null text stays null.
    """
    whole = F.col(text)

    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["pos"]
        piece = F.concat(F.substring(whole, state["pos"] + 1, s["start"] - state["pos"]), F.lit("<"), s["kind"], F.lit(">"))
        return F.struct(
            F.greatest(state["pos"], s["end"]).alias("pos"),
            F.when(fresh, F.concat(state["parts"], F.array(piece))).otherwise(state["parts"]).alias("parts"),
        )

    def join(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring(whole, state["pos"] + 1, F.length(whole)))

    start = F.struct(F.lit(0).alias("pos"), F.array().cast("array<string>").alias("parts"))
    return df.withColumn(text, F.when(F.size(spans) > 0, F.aggregate(spans, start, step, join)).otherwise(whole))
