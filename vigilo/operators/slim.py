"""Slim tables: pruned, cleaned and de-duplicated copies of the current report tables.

Each slim table carries ``year_q``, the validated quarter label of the extract a row
came from, so every downstream filter on quarters can prune partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.functions import text as tx

DRUG_SLIM_KEY = ["primaryid", "year_q", "role_cod", "drugname", "drugname_norm", "prod_ai", "prod_ai_norm",
                 "route", "dose_amt", "dose_unit", "dose_form", "dose_freq", "mfr_sndr", "canonical_mfr"]


def demo_slim(current_demo: DataFrame) -> DataFrame:
    """One row per current case: quarter label, numeric age and canonical sender key."""
    return current_demo.select(
        "primaryid",
        tx.quarter_label("quarter").alias("year_q"),
        "event_dt", "sex",
        tx.lenient_number("age").alias("age"),
        "occr_country", "mfr_sndr", "lit_ref",
        tx.canonical_manufacturer("mfr_sndr").alias("canonical_mfr"),
    ).distinct()


def drug_slim(current_drug: DataFrame) -> DataFrame:
    """Distinct cleaned drug records with the lowest numeric drug_seq of each.

    Exact duplicate raw rows do not change the result, so this may take the pruned drug
    table before or after duplicate removal; the group-by absorbs repeats.
    """
    cleaned_name = tx.clean_name("drugname")
    cleaned_ai = tx.clean_name("prod_ai")
    rows = current_drug.select(
        "primaryid",
        tx.quarter_label("quarter").alias("year_q"),
        F.upper(tx.strip("role_cod")).alias("role_cod"),
        cleaned_name.alias("drugname"),
        tx.search_key(cleaned_name).alias("drugname_norm"),
        cleaned_ai.alias("prod_ai"),
        tx.search_key(cleaned_ai).alias("prod_ai_norm"),
        "route", "dose_amt", "dose_unit", "dose_form", "dose_freq",
        F.lit("").alias("mfr_sndr"),
        F.lit("").alias("canonical_mfr"),
        tx.whole_number("drug_seq").alias("seq"),
    )
    return rows.groupBy(*DRUG_SLIM_KEY).agg(F.min("seq").alias("drug_seq"))


def reac_slim(current_reac: DataFrame) -> DataFrame:
    """Distinct (case, quarter, cleaned reaction term, lower-case key)."""
    pt = tx.clean_name("pt")
    return current_reac.select(
        "primaryid", tx.quarter_label("quarter").alias("year_q"),
        pt.alias("pt"), tx.search_key(pt).alias("pt_norm"),
    ).distinct()


def outc_slim(current_outc: DataFrame) -> DataFrame:
    """Distinct (case, quarter, upper-case outcome code)."""
    return current_outc.select(
        "primaryid", tx.quarter_label("quarter").alias("year_q"),
        F.upper(tx.strip("outc_cod")).alias("outc_cod"),
    ).distinct()


def rpsr_slim(current_rpsr: DataFrame) -> DataFrame:
    """Distinct (case, quarter, upper-case report-source code)."""
    return current_rpsr.select(
        "primaryid", tx.quarter_label("quarter").alias("year_q"),
        F.upper(tx.strip("rpsr_cod")).alias("rpsr_cod"),
    ).distinct()


def indi_slim(current_indi: DataFrame) -> DataFrame:
    """Distinct case-level indications; the link to a drug record is dropped."""
    pt = tx.clean_name("indi_pt")
    return current_indi.select(
        "primaryid", tx.quarter_label("quarter").alias("year_q"),
        pt.alias("indi_pt"), tx.search_key(pt).alias("indi_pt_norm"),
    ).distinct()


def dose_buckets(drug_slim_df: DataFrame) -> DataFrame:
    """Dose labels per slim drug row: trimmed amount or 'Not reported', lower-case unit."""
    amt = tx.strip("dose_amt")
    unit = tx.strip("dose_unit")
    return drug_slim_df.select(
        "primaryid", "dose_amt", "dose_unit",
        F.when(tx.is_blank("dose_amt"), F.lit("Not reported")).otherwise(amt).alias("dose_amt_bucket"),
        F.when(tx.is_blank("dose_unit"), F.lit("")).otherwise(F.lower(unit)).alias("dose_unit_norm"),
    )
