"""Column expressions that clean the free-text fields of adverse-event reports.

Every function maps Columns to a Column with built-in Spark expressions only, so the
cleaning runs inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trailing company-form words removed from sender names, one at a time from the end.
COMPANY_SUFFIXES = ("inc", "incorporated", "corp", "corporation", "company", "co", "ltd", "limited", "llc", "plc",
                    "ag", "gmbh", "sa", "nv", "bv", "oyj", "kk")

# Readable labels for drug role codes and serious-outcome codes.
ROLE_LABELS = {
    "PS": "Primary suspect",
    "SS": "Secondary suspect",
    "C": "Concomitant",
    "I": "Interacting",
}
OUTCOME_LABELS = {
    "DE": "Death",
    "LT": "Life-threatening",
    "HO": "Hospitalization",
    "DS": "Disability",
    "CA": "Congenital anomaly",
    "RI": "Required intervention",
    "OT": "Other",
}

# Chart-style placeholder labels that carry no category.
PLACEHOLDER_LABELS = ("none", "undefined", "nan", "null")

# Whitespace characters trimmed from text values (the same set as the regex class \s).
WHITESPACE = " \t\n\u000b\f\r"
# Trailing characters removed from names when cleaning them.
NAME_TAIL = ".,;:!" + WHITESPACE

_SUFFIX_TAIL = r"(^| )((" + "|".join(COMPANY_SUFFIXES) + r")( |$))+$"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)$"
_QUARTER = r"^[0-9]{4}Q[1-4]$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (spaces, tabs, line breaks)."""
    return F.btrim(_c(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True for NULL or whitespace-only text."""
    return F.coalesce(strip(c) == F.lit(""), F.lit(True))


def not_blank(c: Column | str) -> Column:
    return ~is_blank(c)


def clean_name(c: Column | str) -> Column:
    """Trim, drop a trailing run of ``.,;:!`` and whitespace, collapse inner whitespace.

    Case is kept and NULL stays NULL, so cleaned names still group case-sensitively.
    """
    no_tail = F.rtrim(strip(c), F.lit(NAME_TAIL))
    return F.regexp_replace(no_tail, r"\s+", " ")


def search_key(c: Column | str) -> Column:
    """Lower-case search key of an already cleaned name; NULL becomes ''."""
    return F.coalesce(F.lower(_c(c)), F.lit(""))


def query_key(c: Column | str) -> Column:
    """Key of a typed search: trimmed and lower-cased, NULL becomes ''."""
    return F.coalesce(F.lower(strip(c)), F.lit(""))


def quarter_label(c: Column | str) -> Column:
    """``YYYYQn`` from a raw quarter label (case and spaces ignored), else ''."""
    squeezed = F.upper(F.translate(_c(c), WHITESPACE, ""))
    return F.when(squeezed.rlike(_QUARTER), squeezed).otherwise(F.lit(""))


def full_date(c: Column | str) -> Column:
    """The day of a complete, valid YYYYMMDD date, else NULL."""
    t = strip(c)
    return F.when(t.rlike(r"^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd"))


def lenient_number(c: Column | str) -> Column:
    """Text to double when it is a plain decimal number, else NULL ('NA', '1,000', 'NaN' ...)."""
    t = strip(c)
    return F.when(t.rlike(_NUMBER), t.try_cast("double"))


def truncate_whole(c: Column | str) -> Column:
    """Truncate a double toward zero to a bigint; NULL when absent or out of range."""
    return _c(c).try_cast("bigint")


def case_version(c: Column | str) -> Column:
    """Numeric case version: a decimal number truncated to an integer, anything else 0."""
    return F.coalesce(truncate_whole(lenient_number(c)), F.lit(0).cast("bigint"))


def whole_number(c: Column | str) -> Column:
    """A trimmed non-negative whole number as bigint, else NULL (used for drug sequences)."""
    t = strip(c)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


def canonical_manufacturer(c: Column | str) -> Column:
    """Canonical company key of a sender name.

    Lower-case, every run of non-letter/non-digit characters becomes one space, trim,
    then trailing company-form words are removed while any remain (all may go).
    NULL gives ''.
    """
    lowered = F.lower(_c(c))
    spaced = F.regexp_replace(lowered, r"[^\p{L}\p{N}]+", " ")
    trimmed = F.regexp_replace(spaced, r"^ +| +$", "")
    stripped = F.regexp_replace(trimmed, _SUFFIX_TAIL, "")
    return F.coalesce(F.regexp_replace(stripped, r"^ +| +$", ""), F.lit(""))


def _label_map(labels: dict[str, str]) -> Column:
    pairs = []
    for k, v in labels.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)


def role_label(code: Column | str) -> Column:
    """Readable role label; unknown codes pass through."""
    return F.coalesce(F.try_element_at(_label_map(ROLE_LABELS), _c(code)), _c(code))


def outcome_label(code: Column | str) -> Column:
    """Readable outcome label; unknown codes pass through."""
    return F.coalesce(F.try_element_at(_label_map(OUTCOME_LABELS), _c(code)), _c(code))


def is_placeholder(c: Column | str) -> Column:
    """True for blank labels and chart placeholders such as 'None' or 'nan'."""
    low = F.lower(strip(c))
    return is_blank(c) | low.isin(*PLACEHOLDER_LABELS)


def shorten(c: Column | str, limit: int, keep: int) -> Column:
    """Text longer than ``limit`` becomes its first ``keep`` characters plus '...'."""
    col = _c(c)
    return F.when(F.length(col) > limit, F.concat(F.substring(col, 1, keep), F.lit("..."))).otherwise(col)
