"""Listing and record-join jobs: case tables, pages, recent records and joined views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.functions import text as tx
from vigilo.operators import cohorts as co
from vigilo.operators import filters as flt
from vigilo.operators import listings as ls
from vigilo.sources.tables import ReportData, report_data

DEFAULT_DRUG = ("VELNOXA",)


def _case_table(data: ReportData, names, role, quarters) -> DataFrame:
    cohort = co.cohort_by_drug(data.drug_slim, None if names is None else list(names), quarters, role)
    role_rows = data.drug_slim.where(flt.role_predicate(role))
    return ls.case_table(cohort, data.demo_slim, role_rows, data.reac_slim, data.outc_slim, data.indi_slim)


def case_table(spark: SparkSession, data_dir: str, names: Sequence[str] | None = DEFAULT_DRUG,
               role: str = "PS", quarters: Sequence[str] = ()) -> DataFrame:
    """One row per case of a drug cohort with its first drug record, demographics and outcomes."""
    return _case_table(report_data(spark, data_dir), names, role, quarters)


def literature_cases(spark: SparkSession, data_dir: str, names: Sequence[str] | None = DEFAULT_DRUG,
                     role: str = "PS", quarters: Sequence[str] = ()) -> DataFrame:
    """Cases of a drug cohort that cite a literature reference."""
    rows = _case_table(report_data(spark, data_dir), names, role, quarters)
    return rows.where(tx.not_blank("lit_ref")).select("primaryid", "event_dt", "drug_name", "lit_ref")


def paginate_cases(spark: SparkSession, data_dir: str, names: Sequence[str] | None = DEFAULT_DRUG,
                   role: str = "PS", quarters: Sequence[str] = (), page: int = 2,
                   page_size: int = 100) -> DataFrame:
    """One page of a cohort's case listing, newest event first."""
    rows = _case_table(report_data(spark, data_dir), names, role, quarters)
    return ls.paginate(rows, page, page_size).select("position", "primaryid", "event_dt")


def recent_records(spark: SparkSession, data_dir: str, names: Sequence[str] | None = DEFAULT_DRUG,
                   role: str = "PS", quarters: Sequence[str] = (), limit: int = 100) -> DataFrame:
    """Up to ``limit`` drug records of a drug cohort in the role, newest quarter first."""
    data = report_data(spark, data_dir)
    cohort = co.cohort_by_drug(data.drug_slim, None if names is None else list(names), quarters, role)
    return ls.recent_records(cohort, data.drug_slim, role, limit)


def first_per_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """One representative drug record, reaction and indication for every current case."""
    data = report_data(spark, data_dir)
    return ls.first_per_case(data.demo_slim, data.drug_slim, data.reac_slim, data.indi_slim)


def case_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current case's demographics beside each of its reactions."""
    data = report_data(spark, data_dir)
    demo = data.demo_slim.select("primaryid", "sex", "age", "occr_country")
    return data.reac_slim.select("primaryid", "year_q", "pt").join(demo, "primaryid")


def drug_reaction_pairs(spark: SparkSession, data_dir: str, primary_only: bool = True) -> DataFrame:
    """Every drug paired with every reaction within each current case."""
    data = report_data(spark, data_dir)
    return ls.drug_reaction_pairs(data.drug_slim, data.reac_slim, primary_only)


def _seq_join(data: ReportData, other: str, seq_col: str, cols: list[str]) -> DataFrame:
    drug = data.current("drug").select("primaryid", "drug_seq", "drugname",
                                       tx.strip("drug_seq").alias("_seq"))
    rows = data.current(other).select("primaryid", *cols, tx.strip(seq_col).alias("_seq"))
    return drug.join(rows, ["primaryid", "_seq"]).select("primaryid", "drug_seq", "drugname", *cols)


def drug_indications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current drug record with what it was given for."""
    return _seq_join(report_data(spark, data_dir), "indi", "indi_drug_seq", ["indi_pt"])


def drug_therapy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current drug record with its therapy periods (dates stay text)."""
    return _seq_join(report_data(spark, data_dir), "ther", "dsg_drug_seq",
                     ["start_dt", "end_dt", "dur", "dur_cod"])


def fatal_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cases reporting death as an outcome."""
    data = report_data(spark, data_dir)
    deaths = data.outc_slim.where(F.col("outc_cod") == "DE").select("primaryid")
    return data.demo_slim.join(deaths, "primaryid", "left_semi").select(
        "primaryid", "year_q", "sex", "age", "occr_country")


# Factors that turn an age in the unit of age_cod into years.
AGE_UNIT_YEARS = {"YR": 1.0, "DEC": 10.0, "MON": 1.0 / 12.0, "WK": 7.0 / 365.25, "DY": 1.0 / 365.25,
                  "HR": 1.0 / 8766.0}


def event_dates_and_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial event dates as first/last covered day, and ages converted to years."""
    data = report_data(spark, data_dir)
    demo = data.current_demo
    t = tx.strip("event_dt")
    day = F.when(t.rlike(r"^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd"))
    month = F.when(t.rlike(r"^[0-9]{6}$"), F.try_to_date(t, "yyyyMM"))
    year = F.when(t.rlike(r"^[0-9]{4}$"), F.try_to_date(t, "yyyy"))
    start = F.coalesce(day, month, year)
    end = F.coalesce(day, F.last_day(month), F.when(year.isNotNull(), F.date_add(F.add_months(year, 12), -1)))
    pairs = []
    for k, v in AGE_UNIT_YEARS.items():
        pairs += [F.lit(k), F.lit(v)]
    factor = F.try_element_at(F.create_map(*pairs), F.upper(tx.strip("age_cod")))
    return demo.select("primaryid", start.alias("event_from"), end.alias("event_to"),
                       (tx.lenient_number("age") * factor).alias("age_years")).dropDuplicates(["primaryid"])
