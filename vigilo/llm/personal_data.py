"""Find personal data in texts with SQL functions only.

Regular expressions propose spans, validators confirm them (Luhn's checksum for cards,
mod-97 for bank accounts, ranges for the rest), and words close by adjust a score. The
patterns are written so that a long run of similar characters is read once, and not again
from each of its characters.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Kind(NamedTuple):
    """A kind of personal data: its pattern, its score, and words that raise the score."""

    name: str
    pattern: str
    score: float
    context: str


_EMAIL_CHARACTER = "[A-Za-z0-9._%+-]"
KINDS = (
    Kind("email", rf"(?:\G|(?<!{_EMAIL_CHARACTER})){_EMAIL_CHARACTER}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         0.9, "mail|contact|write|address"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.6, "ip|host|server|client|login"),
    Kind("card", r"[0-9](?:[ -]?[0-9]){12,}+", 0.7, "card|visa|credit|debit|payment|karte|tarjeta|carte"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.7, "phone|tel|call|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         0.8, "iban|account|bank|konto|cuenta|compte"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, "ssn|social|security|insurance"),
)
#: Kinds that are reported whatever their score.
ALWAYS = ("email", "ip", "card", "phone")

_MARK, _INSTEAD = "\x01", "\x02"
_NEAR = 40


def find_personal_data(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Return ``(doc_id, spans)`` for every row of ``docs``, reading ``doc_id`` and ``text``.

    ``spans`` is an array of ``kind, start, end, value, score``, by kind in the order of KINDS
    and then by start. Positions count code points, the end is exclusive. Spans of one kind
    don't overlap; those of different kinds may. Kinds outside ALWAYS need ``least_score``,
    which some reach only with a fitting word within 40 characters. Null and empty texts
    have no spans; repeated rows are reported each.
    """
    text = F.translate(F.coalesce("text", F.lit("")), _MARK, _INSTEAD)
    has_digit = F.regexp_like("text", F.lit("[0-9]"))
    prepared = docs.select("doc_id", text.alias("text")).withColumn("has_digit", has_digit)
    # Matches are put between marks, so every second piece is one.
    pieces = {k.name: F.when(F.contains("text", F.lit("@")) if k.name == "email" else F.col("has_digit"),
                             F.split(F.regexp_replace("text", k.pattern, f"{_MARK}$0{_MARK}"), _MARK))
              for k in KINDS}
    cut = prepared.select("doc_id", *[p.alias(name) for name, p in pieces.items()])
    return cut.select("doc_id", F.concat(*[_spans(k, least_score) for k in KINDS]).alias("spans"))


def _spans(kind: Kind, least_score: float) -> Column:
    pieces = F.col(kind.name)
    none = F.array().cast("array<struct<kind: string, start: long, end: long, value: string, score: double>>")
    ends = F.aggregate(pieces, F.array(F.lit(0).cast("long")),
                       lambda ends, piece: F.concat(ends, F.array(F.element_at(ends, -1) + F.length(piece))))
    places = F.arrays_zip(F.sequence(F.lit(0), F.size(pieces) - 1).alias("i"), ends.alias("start"), pieces.alias("value"))

    def described(place: Column) -> Column:
        before = F.right(F.get(pieces, place["i"] - 1), F.lit(_NEAR))
        after = F.left(F.get(pieces, place["i"] + 1), F.lit(_NEAR))
        close = F.regexp_like(F.concat_ws(" ", before, after), F.lit(rf"(?i)\b(?:{kind.context})"))
        return F.struct(F.lit(kind.name).alias("kind"), place["start"].alias("start"),
                        (place["start"] + F.length(place["value"])).alias("end"), place["value"].alias("value"),
                        (F.lit(kind.score) + F.when(close, 0.3).otherwise(0.0)).alias("score"))

    proposed = F.filter(places, lambda p: (p["i"] % 2 == 1) & _VALID[kind.name](p["value"]))
    found = F.transform(proposed, described)
    if kind.name not in ALWAYS:
        found = F.filter(found, lambda s: s["score"] >= least_score)
    return F.when(F.size(pieces) > 1, found).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """13 to 19 digits; every second one from the right counts double, less 9 if over 9."""
    digits = F.reverse(_digits(value))

    def weight(i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + weight(i))
    return F.length(digits).between(13, 19) & (total % 10 == 0)


def _passes_mod_97(value: Column) -> Column:
    """With the first four characters moved to the end and A = 10 ... Z = 35, the rest is 1."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.left(plain, F.lit(4)))

    def add(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(moved, i, F.lit(1)))
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), add) == 1


def _parts_are_bytes(value: Column) -> Column:
    significant = F.transform(F.split(value, r"\."), lambda part: F.ltrim(part, F.lit("0")))
    return F.forall(significant, lambda part: (F.length(part) <= 3)
                    & (F.coalesce(F.try_to_number(part, F.lit("999")), F.lit(0)) <= 255))


_VALID = {
    "email": lambda value: F.lit(True),
    "ip": _parts_are_bytes,
    "card": _passes_luhn,
    "phone": lambda value: F.length(_digits(value)).between(9, 15),
    "iban": _passes_mod_97,
    "ssn": lambda value: ~F.regexp_like(value, F.lit("^(000|666|9)|-00-|0000$")),
}
