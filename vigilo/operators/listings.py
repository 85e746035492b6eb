"""Case-grain listings and record joins: first records, case tables, pages, pairs.

Children are reduced to case grain (one representative drug record, first reaction and
indication, outcome list) before they meet, so every join in a case listing is one to one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilo.functions import text as tx
from vigilo.operators import filters as flt
from vigilo.operators.ranking import number_lists
from vigilo.session import share


def _null_last_seq() -> Column:
    return F.coalesce(F.col("drug_seq"), F.lit(2**62).cast("bigint"))


def first_drug(drug_slim: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per case the drug record with the smallest drug_seq (NULL last), ties by name, role, then the other fields.

    A ``min(struct(...))`` aggregate with partial results: no sort of a whole case group.
    """
    rec = F.struct(
        F.col("drug_seq").isNull().alias("_seq_null"), _null_last_seq().alias("_seq"),
        F.coalesce("drugname", F.lit("")).alias("_name"), F.coalesce("role_cod", F.lit("")).alias("_role"),
        "drug_seq", "drugname", "role_cod", "route", "dose_amt", "dose_unit", "dose_form", "dose_freq", "prod_ai")
    return drug_slim.groupBy(*by, "primaryid").agg(F.min(rec).alias("r")).select(
        *by, "primaryid", "r.drug_seq", "r.drugname", "r.role_cod", "r.prod_ai", "r.route", "r.dose_amt",
        "r.dose_unit", "r.dose_form", "r.dose_freq")


def first_term(df: DataFrame, col: str, alias: str) -> DataFrame:
    """Per case the smallest non-blank value of ``col`` in text order."""
    return df.where(tx.not_blank(col)).groupBy("primaryid").agg(F.min(col).alias(alias))


def outcome_lists(outc_slim: DataFrame) -> DataFrame:
    """Per case its distinct non-blank outcome codes, sorted, joined with ', '."""
    codes = outc_slim.where(tx.not_blank("outc_cod")).select("primaryid", "outc_cod").distinct()
    return codes.groupBy("primaryid").agg(
        F.array_join(F.array_sort(F.collect_list("outc_cod")), ", ").alias("outcomes"))


def first_per_case(demo_slim: DataFrame, drug_slim: DataFrame, reac_slim: DataFrame,
                   indi_slim: DataFrame) -> DataFrame:
    """One row per current case: first drug record, first reaction, first indication."""
    cases = demo_slim.select("primaryid").distinct()
    return (cases
            .join(first_drug(drug_slim).select("primaryid", "drug_seq", "drugname", "role_cod", "prod_ai"),
                  "primaryid", "left")
            .join(first_term(reac_slim, "pt", "top_reaction"), "primaryid", "left")
            .join(first_term(indi_slim, "indi_pt", "top_indication"), "primaryid", "left"))


CASE_TABLE_COLUMNS = ["primaryid", "event_dt", "drug_name", "country", "role", "route", "dose", "dose_form",
                      "dose_freq", "manufacturer", "canonical_mfr", "active_ingredient", "top_reaction",
                      "outcomes", "top_indication", "lit_ref"]


def case_table(cohort: DataFrame, demo_slim: DataFrame, drug_rows: DataFrame, reac_slim: DataFrame,
               outc_slim: DataFrame, indi_slim: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per cohort case having a drug record among ``drug_rows``, every missing value ''.

    ``drug_rows`` are the drug records already filtered by role; with ``by`` (for example
    request_id) they carry that key, so each request picks its own first record.
    """
    ids = cohort.select(*by, "primaryid").distinct()
    ids_only = ids.select("primaryid").distinct()
    drugs = first_drug(drug_rows.join(ids_only, "primaryid", "left_semi"), by)
    demo = demo_slim.join(ids_only, "primaryid", "left_semi").select(
        "primaryid", "event_dt", "occr_country", "mfr_sndr", "canonical_mfr", "lit_ref")
    reac = first_term(reac_slim.join(ids_only, "primaryid", "left_semi"), "pt", "top_reaction")
    indi = first_term(indi_slim.join(ids_only, "primaryid", "left_semi"), "indi_pt", "top_indication")
    outc = outcome_lists(outc_slim.join(ids_only, "primaryid", "left_semi"))
    rows = (ids.join(drugs, [*by, "primaryid"], "inner")
            .join(demo, "primaryid", "left").join(reac, "primaryid", "left")
            .join(outc, "primaryid", "left").join(indi, "primaryid", "left"))

    def s(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(""))

    dose = tx.strip(F.concat_ws(" ", s("dose_amt"), s("dose_unit")))
    return rows.select(
        *by, "primaryid", s("event_dt").alias("event_dt"), s("drugname").alias("drug_name"),
        s("occr_country").alias("country"), s("role_cod").alias("role"), s("route").alias("route"),
        dose.alias("dose"), s("dose_form").alias("dose_form"), s("dose_freq").alias("dose_freq"),
        s("mfr_sndr").alias("manufacturer"), s("canonical_mfr").alias("canonical_mfr"),
        s("prod_ai").alias("active_ingredient"), s("top_reaction").alias("top_reaction"),
        s("outcomes").alias("outcomes"), s("top_indication").alias("top_indication"),
        s("lit_ref").alias("lit_ref"))


def listing_order() -> list[Column]:
    """Newest event first ('' last), then primaryid as text."""
    return [(F.col("event_dt") == "").asc(), F.col("event_dt").desc(), F.col("primaryid").asc()]


def recent_records(cohort: DataFrame, drug_slim: DataFrame, role: str | None, limit: int = 100) -> DataFrame:
    """Up to ``limit`` drug records of the cohort in the role, newest quarter first."""
    rows = drug_slim.where(flt.role_predicate(role)).join(cohort.select("primaryid"), "primaryid", "left_semi")
    ordered = rows.orderBy(F.desc("year_q"), F.asc("primaryid"), F.asc_nulls_last("drug_seq"), F.asc("drugname"))
    return ordered.limit(limit).select("primaryid", "year_q", "drug_seq", "role_cod", "drugname", "prod_ai",
                                       "route", "dose_amt", "dose_unit", "dose_form", "dose_freq")


def paginate(listing: DataFrame, page: int, page_size: int = 100) -> DataFrame:
    """One 1-based page of a listing in ``listing_order``, with each row's position.

    ``offset`` + ``limit`` over a global sort: Spark runs it as a top-k of
    ``page * page_size`` rows per partition, never a full sort on one task.
    """
    start = (page - 1) * page_size
    ordered = listing.orderBy(*listing_order())
    page_rows = ordered.offset(start).limit(page_size) if start > 0 else ordered.limit(page_size)
    w_order = listing_order()
    from pyspark.sql import Window
    return page_rows.withColumn("position", (F.row_number().over(Window.orderBy(*w_order)) + F.lit(start))
                                .cast("bigint"))


def request_listings(members: DataFrame, lists: DataFrame, data, columns: Sequence[Column | str]) -> DataFrame:
    """The complete case listing of every request: (request_id, position, *columns).

    ``members`` and ``lists`` say which requests list a case, as ``SearchCounts.lists`` does.
    ``columns`` are made of those of ``case_table``. A case that many requests list is put together
    and sorted once for each role filter; positions follow ``listing_order``.
    """
    listed = share(members.groupBy("primaryid", "role_key").agg(F.flatten(F.collect_list("list_ids")).alias("list_ids")))
    cases = listed.select("role_key", "primaryid")
    records = data.drug_slim.join(cases, "primaryid").where((F.col("role_key") == "*") | (F.col("role_cod") == F.col("role_key")))
    facts = ["event_dt", "occr_country", "mfr_sndr", "canonical_mfr", "lit_ref"]
    demo = data.demo_slim.groupBy("primaryid").agg(F.max(F.struct(*facts)).alias("d")).select("primaryid", "d.*")
    table = case_table(cases, demo, records, data.reac_slim, data.outc_slim, data.indi_slim, by=("role_key",))
    rows = table.join(listed, ["role_key", "primaryid"]).select(F.struct(*columns).alias("case"), "event_dt", "primaryid", "list_ids")
    return number_lists(rows, lists, listing_order()).select("request_id", "position", "case.*")


def drug_reaction_pairs(drug_slim: DataFrame, reac_slim: DataFrame, primary_only: bool = True) -> DataFrame:
    """Distinct (case, drug, reaction) pairs within each case, optionally primary suspects only.

    Both sides are projected and de-duplicated to (case, name) first, so the per-case
    product is of distinct names only.
    """
    drugs = drug_slim.where(tx.not_blank("drugname"))
    if primary_only:
        drugs = drugs.where(F.col("role_cod") == "PS")
    d = drugs.select("primaryid", "drugname").distinct()
    r = reac_slim.where(tx.not_blank("pt")).select("primaryid", "pt").distinct()
    return d.join(r, "primaryid")
