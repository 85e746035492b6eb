"""Short display names for drug concept names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigilo.functions import text as tx

# What a display name leaves out: dose forms, and numbers followed by a unit of strength.
DOSE_FORMS = ("extended release", "oral tablet", "tablet", "capsule", "solution", "injection",
              "suspension", "powder", "release", "hour", "hr")
STRENGTH_UNITS = ("MG", "MCG", "G", "ML", "IU")

_BRACKETED = r"\[([^\]]*)\]"
_LEFT_OUT = rf"(?i)\b(?:{'|'.join(DOSE_FORMS)}|[0-9]+(?:\.[0-9]+)?\s*(?:{'|'.join(STRENGTH_UNITS)}))\b"


def display_name(name: Column, query: Column) -> Column:
    """Name the concept by its remaining words, with its brand (the first bracketed text) behind.

    Without remaining words the query names it. A null counts as empty.
    """
    name, asked = (F.coalesce(c, F.lit("")) for c in (name, query))
    outside = F.array_join(F.split(name, _BRACKETED), "")
    words = F.array_remove(F.split(F.regexp_replace(outside, _LEFT_OUT, ""), r"\s+"), "")
    label = F.btrim(F.array_join(words, " "), F.lit(" ,-/"))
    brand = F.nullif(tx.strip(F.regexp_extract(name, _BRACKETED, 1)), F.lit(""))
    return F.concat_ws(" ", capitalised(F.when(label != "", label).otherwise(tx.strip(asked))),
                       F.concat(F.lit("("), brand, F.lit(")")))


def capitalised(phrase: Column) -> Column:
    """Start every run of letters with a capital, and put its other letters in lower case."""
    runs = F.split(phrase, r"(?<=\p{L})(?=\P{L})|(?<=\P{L})(?=\p{L})")
    return F.array_join(F.transform(runs, F.initcap), "")
