"""Report pages as long tables: one row per (request, panel, rank, key).

Each page resolves its cohorts once for every request of a table, materialises the
small (request_id, primaryid) cohort with ``share``, and derives all panels from it. A
panel row carries a numeric ``value`` (a case count, a KPI) and, for listings, the
record as JSON in ``detail``. Rankings break ties by key ascending.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilo.functions import text as tx
from vigilo.operators import cohorts as co
from vigilo.operators import filters as flt
from vigilo.operators import listings as ls
from vigilo.operators import marts
from vigilo.operators import measures as ms
from vigilo.operators import signals

BY = ["request_id"]
PAGE_COLUMNS = ["request_id", "panel", "rank", "key", "value", "detail"]


def _shape(df: DataFrame, panel: str, key: Column, value: Column, rank: Column | None = None,
           detail: Column | None = None) -> DataFrame:
    return df.select(
        "request_id", F.lit(panel).alias("panel"),
        (rank if rank is not None else F.lit(None)).cast("int").alias("rank"),
        key.cast("string").alias("key"), value.cast("double").alias("value"),
        (detail if detail is not None else F.lit(None)).cast("string").alias("detail"))


def kpi_panel(kpis: DataFrame, panel: str = "kpi") -> DataFrame:
    """Unpivot a one-row-per-request KPI frame into (key = column name, value)."""
    cols = [c for c in kpis.columns if c not in BY]
    long = kpis.select(*BY, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        BY, cols, "key", "value")
    return _shape(long, panel, F.col("key"), F.col("value"))


def top_panel(rows: DataFrame, col: str, panel: str, limit: DataFrame | None,
              label: Column | None = None) -> DataFrame:
    """Per request, the top values of ``col`` by distinct cases; ``limit`` holds (request_id, top_n)."""
    vals = rows.where(tx.not_blank(col)).select(*BY, "primaryid", tx.strip(col).alias("key"))
    counted = ms.count_cases(vals, ["key"], BY)
    order = [F.desc("n_cases"), F.asc("key")]
    if limit is None:
        ranked = ms.rank_rows(counted, order, None, BY, "rank")
    else:
        ranked = ms.rank_rows(counted.join(limit, BY), order, F.col("top_n"), BY, "rank")
    detail = F.to_json(F.struct(label.alias("label"))) if label is not None else None
    return _shape(ranked, panel, F.col("key"), F.col("n_cases"), F.col("rank"), detail)


def trend_panel(cohort: DataFrame, demo_slim: DataFrame, panel: str = "trend") -> DataFrame:
    t = ms.cohort_trend(cohort, demo_slim, BY)
    return _shape(t, panel, F.col("year_q"), F.col("n_cases"))


def listing_panel(rows: DataFrame, panel: str, order: Sequence[Column], cols: Sequence[str],
                  limit: int | None = None) -> DataFrame:
    """The records of each request as JSON in ``detail``; readers page by their ``rank`` in ``order``.

    With a ``limit`` only the first ones are listed.
    """
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*BY).orderBy(*order)))
    if limit is not None:
        ranked = ranked.where(F.col("rank") <= limit)
    return _shape(ranked, panel, F.col("primaryid"), F.lit(None), F.col("rank"),
                  F.to_json(F.struct(*[F.col(c) for c in cols])))


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def request_filters(requests: DataFrame) -> DataFrame:
    """(request_id, req_quarters, req_role, top_n) of every request."""
    return co.requests_frame(requests).join(requests.select("request_id", "top_n"), "request_id")


def _role_rows(df: DataFrame, cohort: DataFrame, reqs: DataFrame) -> DataFrame:
    """Drug rows of each request's cohort that pass that request's role filter."""
    return df.join(cohort, "primaryid").join(reqs.select("request_id", "req_role"), "request_id").where(
        flt.request_role_ok())


class CohortTables:
    """The slim tables restricted to the cases of all cohorts of a page, materialised once.

    Every panel reads these instead of the full tables, so the cohort semi join and the
    upstream curation run once per page rather than once per panel.
    """

    def __init__(self, data, cohort: DataFrame):
        from vigilo.session import share

        ids = cohort.select("primaryid").distinct()
        for name in ("demo_slim", "drug_slim", "reac_slim", "outc_slim", "rpsr_slim", "indi_slim"):
            setattr(self, name, share(getattr(data, name).join(ids, "primaryid", "left_semi")))


def drug_page(data, requests: DataFrame, names: DataFrame, cohort: DataFrame) -> DataFrame:
    """Drug page: KPIs, recent records, trend, sex, age, co-reported drugs, reactions,
    outcomes, report sources, countries and indications of each drug search."""
    data = CohortTables(data, cohort)
    reqs = request_filters(requests)
    limit = reqs.select("request_id", "top_n")
    kpi = kpi_panel(ms.outcome_kpis(cohort, data.outc_slim, BY))
    recent_rows = _role_rows(data.drug_slim, cohort, reqs)
    recent = listing_panel(
        recent_rows, "recent",
        [F.desc("year_q"), F.asc("primaryid"), F.asc_nulls_last("drug_seq"), F.asc("drugname")],
        ["primaryid", "year_q", "drug_seq", "role_cod", "drugname", "prod_ai", "route", "dose_amt", "dose_unit",
         "dose_form", "dose_freq"], limit=100)
    sex = _shape(ms.sex_distribution(cohort, data.demo_slim, BY), "sex", F.col("sex"), F.col("n_cases"))
    age = _shape(ms.age_distribution(cohort, data.demo_slim, BY), "age_group", F.col("age_group"), F.col("n_cases"))
    others = data.drug_slim.join(cohort, "primaryid").join(
        names.select("request_id", "drugname"), ["request_id", "drugname"], "left_anti")
    parts = [
        kpi, recent, trend_panel(cohort, data.demo_slim), sex, age,
        top_panel(others, "drugname", "concomitants", limit),
        top_panel(data.reac_slim.join(cohort, "primaryid"), "pt", "top_reactions", limit),
        top_panel(data.outc_slim.join(cohort, "primaryid"), "outc_cod", "outcomes", limit,
                  tx.outcome_label(F.col("key"))),
        top_panel(data.rpsr_slim.join(cohort, "primaryid"), "rpsr_cod", "reporter", limit),
        top_panel(data.demo_slim.join(cohort, "primaryid"), "occr_country", "countries", limit),
        top_panel(data.indi_slim.join(cohort, "primaryid"), "indi_pt", "indications", limit),
    ]
    return union_all(parts)


def own_records(data, cohort: DataFrame, names: DataFrame | None, reqs: DataFrame) -> DataFrame:
    """The searched drug's own records in each cohort (role filtered), or all cohort
    records in the role when the cohort came from an id list."""
    rows = _role_rows(data.drug_slim, cohort, reqs)
    if names is None:
        return rows
    return rows.join(names.select("request_id", "drugname"), ["request_id", "drugname"], "left_semi")


CASE_LISTING = ["primaryid", "event_dt", "drug_name", "country", "role", "route", "dose", "dose_form",
                "dose_freq", "manufacturer", "canonical_mfr", "active_ingredient", "top_reaction",
                "outcomes", "top_indication", "lit_ref"]


def case_listing(data, cohort: DataFrame, reqs: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each request's whole case table, newest event first."""
    role_rows = _role_rows(data.drug_slim, cohort, reqs).drop("req_role")
    table = ls.case_table(cohort, data.demo_slim, role_rows, data.reac_slim, data.outc_slim, data.indi_slim,
                          by=tuple(BY))
    return listing_panel(table, "cases", ls.listing_order(), cols)


def provider_page(data, requests: DataFrame, names: DataFrame | None, cohort: DataFrame) -> DataFrame:
    """Provider view: ingredients, doses, roles, routes, forms, frequencies, reactions,
    outcomes, indications and the case listing."""
    data = CohortTables(data, cohort)
    reqs = request_filters(requests)
    limit = reqs.select("request_id", "top_n")
    own = own_records(data, cohort, names, reqs)
    role_rows = _role_rows(data.drug_slim, cohort, reqs)
    # One pass over the cohort's drug rows for four panels: unpivot, then one group-by.
    fields = ["role_cod", "route", "dose_form", "dose_freq"]
    long = role_rows.select("request_id", "primaryid", *[F.col(c).cast("string") for c in fields]).unpivot(
        ["request_id", "primaryid"], fields, "field", "key").where(tx.not_blank("key"))
    counted = ms.count_cases(long.withColumn("key", tx.strip("key")), ["field", "key"], BY).join(limit, BY)
    w = Window.partitionBy("request_id", "field").orderBy(F.desc("n_cases"), F.asc("key"))
    ranked = counted.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.col("top_n"))
    panel_names = {"role_cod": "role_counts", "route": "route_counts", "dose_form": "dose_form_counts",
                   "dose_freq": "dose_freq_counts"}
    mapping = F.create_map(*[x for k, v in panel_names.items() for x in (F.lit(k), F.lit(v))])
    fields_panel = ranked.select(
        "request_id", F.element_at(mapping, F.col("field")).alias("panel"), F.col("rank").cast("int").alias("rank"),
        F.col("key").cast("string").alias("key"), F.col("n_cases").cast("double").alias("value"),
        F.when(F.col("field") == "role_cod", tx.role_label("key")).alias("detail"))
    dose = own.select("request_id", "primaryid", ms.dose_label().alias("dose"))
    parts = [
        top_panel(own, "prod_ai", "ingredients", limit),
        top_panel(dose, "dose", "dose_counts", limit),
        fields_panel,
        top_panel(data.reac_slim.join(cohort, "primaryid"), "pt", "reactions", limit),
        top_panel(data.outc_slim.join(cohort, "primaryid"), "outc_cod", "outcomes", limit,
                  tx.outcome_label(F.col("key"))),
        top_panel(data.indi_slim.join(cohort, "primaryid"), "indi_pt", "indications", limit),
        case_listing(data, cohort, reqs, CASE_LISTING),
    ]
    return union_all(parts)


def drug_manufacturer_page(data, requests: DataFrame, names: DataFrame | None, cohort: DataFrame) -> DataFrame:
    """Drug-by-manufacturer view: ingredients, trend, manufacturers, countries, outcomes,
    dose forms and a case listing."""
    data = CohortTables(data, cohort)
    reqs = request_filters(requests)
    limit = reqs.select("request_id", "top_n")
    own = own_records(data, cohort, names, reqs)
    demo = data.demo_slim.join(cohort, "primaryid")
    parts = [
        top_panel(own, "prod_ai", "ingredients", limit),
        trend_panel(cohort, data.demo_slim, "quarterly_trend"),
        top_panel(demo, "canonical_mfr", "manufacturer_counts", limit),
        top_panel(demo, "occr_country", "country_counts", limit),
        top_panel(data.outc_slim.join(cohort, "primaryid"), "outc_cod", "outcome_counts", limit,
                  tx.outcome_label(F.col("key"))),
        top_panel(_role_rows(data.drug_slim, cohort, reqs), "dose_form", "dose_form_counts", limit),
        case_listing(data, cohort, reqs, ["primaryid", "event_dt", "manufacturer", "country", "active_ingredient",
                                          "dose_form", "outcomes"]),
    ]
    return union_all(parts)


def manufacturer_page(data, requests: DataFrame, cohort: DataFrame) -> DataFrame:
    """Manufacturer page: KPIs with drug and country counts, trend, drugs, ingredients,
    outcomes, indications, countries and a case listing."""
    data = CohortTables(data, cohort)
    reqs = request_filters(requests)
    limit = reqs.select("request_id", "top_n")
    kpis = ms.outcome_kpis(cohort, data.outc_slim, BY)
    drug_rows = data.drug_slim.join(cohort, "primaryid")
    demo = data.demo_slim.join(cohort, "primaryid")
    extra = (drug_rows.where(tx.not_blank("drugname")).groupBy(*BY).agg(F.countDistinct("drugname").alias("unique_drugs"))
             .join(demo.where(tx.not_blank("occr_country")).groupBy(*BY)
                   .agg(F.countDistinct("occr_country").alias("countries")), BY, "full"))
    kpis = kpis.join(extra, BY, "left").fillna(0, ["unique_drugs", "countries"])
    role_rows = _role_rows(data.drug_slim, cohort, reqs)
    parts = [
        kpi_panel(kpis),
        trend_panel(cohort, data.demo_slim, "quarterly_trend"),
        top_panel(role_rows, "drugname", "drug_counts", limit),
        top_panel(role_rows, "prod_ai", "ingredient_counts", limit),
        top_panel(data.outc_slim.join(cohort, "primaryid"), "outc_cod", "outcome_counts", limit,
                  tx.outcome_label(F.col("key"))),
        top_panel(data.indi_slim.join(cohort, "primaryid"), "indi_pt", "indication_counts", limit),
        top_panel(demo, "occr_country", "country_counts", limit),
        case_listing(data, cohort, reqs, ["primaryid", "event_dt", "drug_name", "active_ingredient", "country",
                                          "outcomes", "top_indication"]),
    ]
    return union_all(parts)


def overview_page(data, quarters: Sequence[str], role: str, top_n: int, kpis: DataFrame,
                  trend: DataFrame) -> DataFrame:
    """Overview page (panel, key, value): KPIs and trend under the filters; leaders and
    movers over all quarters and roles."""
    cols = kpis.columns
    kpi = kpis.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], cols, "key", "value")

    def long(df: DataFrame, panel: str, key: str, value: str) -> DataFrame:
        return df.select(F.lit(panel).alias("panel"), F.col(key).cast("string").alias("key"),
                         F.col(value).cast("double").alias("value"))

    drug_sum = marts.drug_summary(data.drug_slim)
    reac_sum = marts.reaction_summary(data.reac_slim)
    parts = [
        kpi.select(F.lit("kpi").alias("panel"), "key", "value"),
        long(trend, "trend", "year_q", "n_cases"),
        long(drug_sum.orderBy(F.desc("n_cases"), F.asc("drugname")).limit(top_n), "top_drugs", "drugname", "n_cases"),
        long(reac_sum.orderBy(F.desc("n_cases"), F.asc("pt")).limit(top_n), "top_reactions", "pt", "n_cases"),
        long(signals.trending(marts.fact_drug_quarter(data.drug_slim), "drugname", 10), "trending_drugs",
             "drugname", "delta"),
        long(signals.trending(marts.fact_reaction_quarter(data.reac_slim), "pt", 10), "trending_reactions",
             "pt", "delta"),
    ]
    return union_all(parts)
