"""Cohorts: sets of current cases chosen by drug, reaction, manufacturer, quarter or id.

A cohort is a lazy one-column DataFrame of distinct ``primaryid`` (plus ``request_id``
in the batch forms); it is never collected. Tables are restricted to a cohort with a
left semi join, which Spark can run as a broadcast or a shuffled join as sizes dictate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.operators import filters as flt


def _none(df: DataFrame, cols: Sequence[str] = ("primaryid",)) -> DataFrame:
    return df.where(F.lit(False)).select(*cols)


def drug_mentions(drug_slim: DataFrame) -> DataFrame:
    """Distinct (primaryid, year_q, role_cod, drugname): the narrow form that cohorts join.

    Removing repeats here, before any join, lets Spark read and group only these columns.
    """
    return drug_slim.select("primaryid", "year_q", "role_cod", "drugname").distinct()


def cohort_by_drug(drug_slim: DataFrame, names: Sequence[str] | None, quarters: Sequence[str] | None = (),
                   role: str | None = "all") -> DataFrame:
    """Cases where one and the same drug record matches the names, quarters and role.

    ``names=None`` means any drug; an empty list gives no cases.
    """
    if names is not None and len(names) == 0:
        return _none(drug_slim)
    pred = flt.quarter_predicate(quarters) & flt.role_predicate(role)
    if names is not None:
        pred = pred & F.col("drugname").isin(*names)
    return drug_slim.where(pred).select("primaryid").distinct()


def has_drug_in_role(drug_slim: DataFrame, role: str | None) -> DataFrame:
    """Cases with some drug record in the role (any drug, any quarter)."""
    return drug_slim.where(flt.role_predicate(role)).select("primaryid").distinct()


def cohort_by_reaction(reac_slim: DataFrame, drug_slim: DataFrame, terms: Sequence[str],
                       quarters: Sequence[str] | None = (), role: str | None = "all") -> DataFrame:
    """Cases with any of the terms (exact) in the quarters; a role asks for some drug in it."""
    if not terms:
        return _none(reac_slim)
    ids = reac_slim.where(F.col("pt").isin(*terms) & flt.quarter_predicate(quarters)).select("primaryid")
    if not flt.is_all_roles(role):
        ids = ids.join(has_drug_in_role(drug_slim, role), "primaryid", "left_semi")
    return ids.distinct()


def cohort_by_manufacturer(demo_slim: DataFrame, drug_slim: DataFrame, names: Sequence[str],
                           quarters: Sequence[str] | None = (), role: str | None = "all") -> DataFrame:
    """Cases sent by the canonical manufacturers in the quarters; a role asks for some drug in it."""
    if not names:
        return _none(demo_slim)
    ids = demo_slim.where(F.col("canonical_mfr").isin(*names) & flt.quarter_predicate(quarters)).select("primaryid")
    if not flt.is_all_roles(role):
        ids = ids.join(has_drug_in_role(drug_slim, role), "primaryid", "left_semi")
    return ids.distinct()


def cohort_by_quarter(demo_slim: DataFrame, quarters: Sequence[str] | None) -> DataFrame:
    """Current cases filed in the quarters; an empty list keeps every case."""
    return demo_slim.where(flt.quarter_predicate(quarters)).select("primaryid").distinct()


def intersect_cohorts(a: DataFrame, b: DataFrame) -> DataFrame:
    """Cases in both cohorts (set semantics)."""
    return a.select("primaryid").intersect(b.select("primaryid"))


def restrict(df: DataFrame, cohort: DataFrame, keys: Sequence[str] = ("primaryid",)) -> DataFrame:
    """Rows of ``df`` whose case is in the cohort; rows keep all their columns."""
    return df.join(cohort.select(*keys), list(keys), "left_semi")


def attach(df: DataFrame, cohort: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows of ``df`` tagged with every cohort key (e.g. request_id) whose cohort holds the case."""
    return df.join(cohort.select(*by, "primaryid").distinct(), "primaryid", "inner")


# Batch forms: one cohort per request, keyed by request_id.

def requests_frame(requests: DataFrame) -> DataFrame:
    """Request filters as columns: cleaned quarter array and role code (NULL = all roles)."""
    return requests.select(
        "request_id",
        flt.request_quarters("quarters").alias("req_quarters"),
        flt.request_role("role_filter").alias("req_role"),
    )


def batch_cohort_by_drug(drug_slim: DataFrame, names: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request: cases where one drug record has a resolved name and passes its filters.

    ``names`` holds (request_id, drugname); ``requests`` the request rows with quarters and
    role_filter. Output: distinct (request_id, primaryid).
    """
    req = requests_frame(requests)
    wanted = names.select("request_id", "drugname").distinct().join(req, "request_id")
    rows = drug_mentions(drug_slim).join(wanted, "drugname")
    return (rows.where(flt.request_quarter_ok() & flt.request_role_ok())
            .select("request_id", "primaryid").distinct())


def batch_cohort_by_reaction(reac_slim: DataFrame, drug_slim: DataFrame, terms: DataFrame,
                             requests: DataFrame) -> DataFrame:
    """Per request: cases with one of its terms in its quarters, and some drug in its role."""
    req = requests_frame(requests)
    wanted = terms.select("request_id", F.col("term").alias("pt")).distinct().join(req, "request_id")
    hits = (reac_slim.select("primaryid", "year_q", "pt").join(wanted, "pt")
            .where(flt.request_quarter_ok())
            .select("request_id", "primaryid", "req_role").distinct())
    roles = drug_slim.select("primaryid", "role_cod").distinct()
    any_role = hits.where(F.col("req_role").isNull())
    with_role = hits.where(F.col("req_role").isNotNull()).join(
        roles, (hits["primaryid"] == roles["primaryid"]) & (hits["req_role"] == roles["role_cod"]), "left_semi")
    return any_role.unionByName(with_role).select("request_id", "primaryid").distinct()


def batch_cohort_by_manufacturer(demo_slim: DataFrame, drug_slim: DataFrame, names: DataFrame,
                                 requests: DataFrame) -> DataFrame:
    """Per request: cases sent by its canonical manufacturers in its quarters, with a drug in its role."""
    req = requests_frame(requests)
    wanted = names.select("request_id", "canonical_mfr").distinct().join(req, "request_id")
    hits = (demo_slim.select("primaryid", "year_q", "canonical_mfr").join(wanted, "canonical_mfr")
            .where(flt.request_quarter_ok())
            .select("request_id", "primaryid", "req_role").distinct())
    roles = drug_slim.select("primaryid", "role_cod").distinct()
    any_role = hits.where(F.col("req_role").isNull())
    with_role = hits.where(F.col("req_role").isNotNull()).join(
        roles, (hits["primaryid"] == roles["primaryid"]) & (hits["req_role"] == roles["role_cod"]), "left_semi")
    return any_role.unionByName(with_role).select("request_id", "primaryid").distinct()


def batch_cohort_by_ids(drug_slim: DataFrame, ids: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request: its listed ids that have a drug record passing its quarter and role filters.

    ``ids`` holds (request_id, ids array). Output: distinct (request_id, primaryid).
    """
    req = requests_frame(requests)
    listed = (ids.select("request_id", F.explode("ids").alias("primaryid")).distinct()
              .join(req, "request_id"))
    rows = drug_slim.select("primaryid", "year_q", "role_cod").distinct().join(listed, "primaryid")
    return (rows.where(flt.request_quarter_ok() & flt.request_role_ok())
            .select("request_id", "primaryid").distinct())
