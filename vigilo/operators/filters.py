"""Quarter and role filters, for one literal filter set or per request row.

A filter context is a list of quarter labels (blank entries ignored, an empty list keeps
everything) and a drug role ('all' in any case keeps every role).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigilo.functions import text as tx


def clean_quarters(quarters: Sequence[str] | None) -> list[str]:
    """Drop blank entries from a quarter list."""
    return [q for q in (quarters or []) if q is not None and q.strip() != ""]


def quarter_predicate(quarters: Sequence[str] | None, col: str = "year_q") -> Column:
    """Row predicate for a literal quarter list (pushed down as an IN filter)."""
    qs = clean_quarters(quarters)
    return F.lit(True) if not qs else F.col(col).isin(*qs)


def is_all_roles(role: str | None) -> bool:
    return role is None or role.strip().lower() == "all"


def role_code(role: str) -> str:
    return role.strip().upper()


def role_predicate(role: str | None, col: str = "role_cod") -> Column:
    """Row predicate for a literal role; the stored code is already trimmed upper case."""
    return F.lit(True) if is_all_roles(role) else (F.col(col) == F.lit(role_code(role)))


@dataclass(frozen=True)
class Filters:
    """The dashboard's filter context: quarters, drug role and leaderboard size."""

    quarters: tuple[str, ...] = field(default_factory=tuple)
    role: str = "all"
    top_n: int = 20

    def quarter(self, col: str = "year_q") -> Column:
        return quarter_predicate(self.quarters, col)

    def role_ok(self, col: str = "role_cod") -> Column:
        return role_predicate(self.role, col)

    @property
    def all_roles(self) -> bool:
        return is_all_roles(self.role)


# Per-request forms: the request's quarters and role filter travel as columns.

def request_quarters(col: Column | str = "quarters") -> Column:
    """A request's quarter array with blank entries removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.coalesce(c, F.array().cast("array<string>")), lambda q: tx.not_blank(q))


def request_quarter_ok(quarters: Column | str = "req_quarters", year_q: Column | str = "year_q") -> Column:
    """True when the request keeps everything or lists the row's quarter."""
    q = F.col(quarters) if isinstance(quarters, str) else quarters
    y = F.col(year_q) if isinstance(year_q, str) else year_q
    return (F.size(q) == 0) | F.array_contains(q, y)


def request_role(col: Column | str = "role_filter") -> Column:
    """A request's role as a code: NULL means every role, otherwise trimmed upper case."""
    c = F.col(col) if isinstance(col, str) else col
    r = F.upper(tx.strip(c))
    return F.when(c.isNull() | (r == F.lit("ALL")), F.lit(None).cast("string")).otherwise(r)


def request_role_ok(role: Column | str = "req_role", role_cod: Column | str = "role_cod") -> Column:
    r = F.col(role) if isinstance(role, str) else role
    rc = F.col(role_cod) if isinstance(role_cod, str) else role_cod
    return r.isNull() | (rc == r)
