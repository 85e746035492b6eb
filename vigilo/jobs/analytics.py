"""Cohort analytics jobs: cohorts, KPIs, trends and distributions over current cases.

Every job takes ``(spark, data_dir)`` plus keyword parameters and returns a lazy
DataFrame; the defaults describe the typical dashboard question.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.functions import text as tx
from vigilo.operators import cohorts as co
from vigilo.operators import filters as flt
from vigilo.operators import measures as ms
from vigilo.sources.tables import ReportData, report_data

DEFAULT_DRUG = ("VELNOXA",)


def _drug_cohort(data: ReportData, names, role, quarters) -> DataFrame:
    return co.cohort_by_drug(data.drug_slim, None if names is None else list(names), quarters, role)


def top_reactions_for_drug(spark: SparkSession, data_dir: str, names: Sequence[str] | None = DEFAULT_DRUG,
                           role: str = "PS", quarters: Sequence[str] = (), top_n: int = 20) -> DataFrame:
    """Which reactions are reported most in cases where the drug is the primary suspect."""
    data = report_data(spark, data_dir)
    cohort = _drug_cohort(data, names, role, quarters)
    return ms.top_counts(co.restrict(data.reac_slim, cohort), "pt", top_n)


def cohort_by_drug(spark: SparkSession, data_dir: str, names: Sequence[str] | None = DEFAULT_DRUG,
                   role: str = "PS", quarters: Sequence[str] = ()) -> DataFrame:
    """Cases in which one drug record matches the names, quarters and role."""
    return _drug_cohort(report_data(spark, data_dir), names, role, quarters)


def cohort_by_reaction(spark: SparkSession, data_dir: str, terms: Sequence[str] = ("Fatigue",),
                       quarters: Sequence[str] = (), role: str = "SS") -> DataFrame:
    """Cases reporting any of the terms in the quarters, with some drug in the role."""
    data = report_data(spark, data_dir)
    return co.cohort_by_reaction(data.reac_slim, data.drug_slim, list(terms), quarters, role)


def cohort_by_manufacturer(spark: SparkSession, data_dir: str,
                           names: Sequence[str] = ("orvane pharmaceuticals",),
                           quarters: Sequence[str] = (), role: str = "all") -> DataFrame:
    """Cases sent by the canonical manufacturers in the quarters, with some drug in the role."""
    data = report_data(spark, data_dir)
    return co.cohort_by_manufacturer(data.demo_slim, data.drug_slim, list(names), quarters, role)


def cohort_by_quarter(spark: SparkSession, data_dir: str,
                      quarters: Sequence[str] = ("2024Q1", "2024Q2", " ")) -> DataFrame:
    """Current cases filed in the chosen quarters."""
    return co.cohort_by_quarter(report_data(spark, data_dir).case_quarters, quarters)


def intersect_cohorts(spark: SparkSession, data_dir: str, names: Sequence[str] = DEFAULT_DRUG,
                      terms: Sequence[str] = ("Fatigue",)) -> DataFrame:
    """Cases in both a drug cohort and a reaction cohort (any role, all quarters)."""
    data = report_data(spark, data_dir)
    a = co.cohort_by_drug(data.drug_slim, list(names), (), "all")
    b = co.cohort_by_reaction(data.reac_slim, data.drug_slim, list(terms), (), "all")
    return co.intersect_cohorts(a, b)


def outcome_kpis(spark: SparkSession, data_dir: str, names: Sequence[str] | None = DEFAULT_DRUG,
                 role: str = "PS", quarters: Sequence[str] = ()) -> DataFrame:
    """Case, death, hospitalisation, life-threatening and serious counts and rates of a drug cohort."""
    data = report_data(spark, data_dir)
    return ms.outcome_kpis(_drug_cohort(data, names, role, quarters), data.outc_slim)


def global_kpis(spark: SparkSession, data_dir: str, quarters: Sequence[str] = (), role: str = "PS") -> DataFrame:
    """Overview headline numbers; the role affects only the unique drug count."""
    data = report_data(spark, data_dir)
    return global_kpis_frame(data, quarters, role)


def global_kpis_frame(data: ReportData, quarters: Sequence[str], role: str) -> DataFrame:
    cases = co.cohort_by_quarter(data.case_quarters, quarters)
    kpi = ms.outcome_kpis(cases, data.outc_slim, extra_rates=True).withColumn("k", F.lit(1))
    drugs = (co.restrict(co.drug_mentions(data.drug_slim).where(flt.role_predicate(role) & tx.not_blank("drugname")), cases)
             .agg(F.countDistinct("drugname").alias("unique_drugs")).withColumn("k", F.lit(1)))
    reacs = (co.restrict(data.reac_slim.where(tx.not_blank("pt")), cases)
             .agg(F.countDistinct("pt").alias("unique_reactions")).withColumn("k", F.lit(1)))
    return kpi.join(drugs, "k").join(reacs, "k").select(
        "cases", "deaths", "hospitalisations", "life_threatening", "serious", "unique_drugs",
        "unique_reactions", "death_pct", "serious_pct", "hosp_pct", "lt_pct")


def global_trend(spark: SparkSession, data_dir: str, quarters: Sequence[str] = (), role: str = "PS") -> DataFrame:
    """Cases per valid quarter; with a role, only cases having some drug in it."""
    return global_trend_frame(report_data(spark, data_dir), quarters, role)


def global_trend_frame(data: ReportData, quarters: Sequence[str], role: str) -> DataFrame:
    rows = data.case_quarters.where((F.col("year_q") != "") & flt.quarter_predicate(quarters))
    if not flt.is_all_roles(role):
        rows = rows.join(co.has_drug_in_role(data.drug_slim, role), "primaryid", "left_semi")
    return ms.count_cases(rows, ["year_q"]).orderBy("year_q")


def cohort_trend(spark: SparkSession, data_dir: str, names: Sequence[str] | None = DEFAULT_DRUG,
                 role: str = "PS", quarters: Sequence[str] = ()) -> DataFrame:
    """A drug cohort's cases per quarter, ascending."""
    data = report_data(spark, data_dir)
    return ms.cohort_trend(_drug_cohort(data, names, role, quarters), data.case_quarters)


def sex_distribution(spark: SparkSession, data_dir: str, names: Sequence[str] | None = DEFAULT_DRUG,
                     role: str = "PS", quarters: Sequence[str] = ()) -> DataFrame:
    """A drug cohort's cases by reported sex, the missing group kept."""
    data = report_data(spark, data_dir)
    return ms.sex_distribution(_drug_cohort(data, names, role, quarters), data.demo_slim)


def age_distribution(spark: SparkSession, data_dir: str, names: Sequence[str] | None = DEFAULT_DRUG,
                     role: str = "PS", quarters: Sequence[str] = ()) -> DataFrame:
    """A drug cohort's cases by age band, unknown ages left out."""
    data = report_data(spark, data_dir)
    return ms.age_distribution(_drug_cohort(data, names, role, quarters), data.demo_slim)


def _own_records(data: ReportData, names, role, quarters) -> DataFrame:
    """The searched drug's own records within its cohort (co-reported drugs excluded)."""
    cohort = _drug_cohort(data, names, role, quarters)
    rows = data.drug_slim.where(flt.role_predicate(role))
    if names is not None:
        rows = rows.where(F.col("drugname").isin(*names))
    return co.restrict(rows, cohort)


def dose_distribution(spark: SparkSession, data_dir: str, names: Sequence[str] | None = DEFAULT_DRUG,
                      role: str = "PS", quarters: Sequence[str] = (), top_n: int = 20) -> DataFrame:
    """Top dose 'amount unit' labels of the searched drug's own records by cases."""
    data = report_data(spark, data_dir)
    rows = _own_records(data, names, role, quarters).select("primaryid", ms.dose_label().alias("dose"))
    return ms.top_counts(rows, "dose", top_n)


def ingredient_distribution(spark: SparkSession, data_dir: str, names: Sequence[str] | None = DEFAULT_DRUG,
                            role: str = "PS", quarters: Sequence[str] = (), top_n: int = 20) -> DataFrame:
    """Top active ingredients on the searched drug's own records by cases."""
    data = report_data(spark, data_dir)
    return ms.top_counts(_own_records(data, names, role, quarters), "prod_ai", top_n, alias="ingredient")


def category_share(spark: SparkSession, data_dir: str, names: Sequence[str] | None = DEFAULT_DRUG,
                   role: str = "PS", quarters: Sequence[str] = ()) -> DataFrame:
    """Each outcome category's share of all outcome counts in a drug cohort."""
    data = report_data(spark, data_dir)
    rows = co.restrict(data.outc_slim, _drug_cohort(data, names, role, quarters))
    counts = ms.count_cases(rows, ["outc_cod"])
    return ms.category_share(counts, "outc_cod").select("outc_cod", "n_cases", "share_pct")


def co_reported_drugs(spark: SparkSession, data_dir: str, names: Sequence[str] = DEFAULT_DRUG,
                      role: str = "PS", quarters: Sequence[str] = (), top_n: int = 20) -> DataFrame:
    """Other drugs, any role, reported in the drug cohort's cases; excluded before the limit."""
    data = report_data(spark, data_dir)
    cohort = _drug_cohort(data, names, role, quarters)
    rows = co.restrict(co.drug_mentions(data.drug_slim).where(~F.col("drugname").isin(*names)), cohort)
    return ms.top_counts(rows, "drugname", top_n)


def country_counts(spark: SparkSession, data_dir: str, names: Sequence[str] | None = DEFAULT_DRUG,
                   role: str = "PS", quarters: Sequence[str] = (), top_n: int = 20) -> DataFrame:
    """A drug cohort's cases by country of occurrence, blank and placeholder labels dropped."""
    data = report_data(spark, data_dir)
    rows = co.restrict(data.demo_slim, _drug_cohort(data, names, role, quarters))
    rows = rows.where(~tx.is_placeholder("occr_country"))
    return ms.top_counts(rows, "occr_country", top_n)


def trend_by_top_manufacturers(spark: SparkSession, data_dir: str, names: Sequence[str] | None = DEFAULT_DRUG,
                               role: str = "PS", quarters: Sequence[str] = (), n_top: int = 3) -> DataFrame:
    """A drug cohort's quarterly trend split by its three largest reporting manufacturers."""
    data = report_data(spark, data_dir)
    rows = co.restrict(data.demo_slim, _drug_cohort(data, names, role, quarters)).where(
        tx.not_blank("canonical_mfr"))
    top = ms.top_counts(rows, "canonical_mfr", n_top).select("canonical_mfr")
    per_q = rows.where(F.col("year_q") != "").join(top, "canonical_mfr", "left_semi")
    return ms.count_cases(per_q, ["canonical_mfr", "year_q"]).orderBy("canonical_mfr", "year_q")


def report_source_counts(spark: SparkSession, data_dir: str, names: Sequence[str] | None = DEFAULT_DRUG,
                         role: str = "PS", quarters: Sequence[str] = (), top_n: int = 20) -> DataFrame:
    """Who reported a drug cohort's cases: cases per report-source code."""
    data = report_data(spark, data_dir)
    rows = co.restrict(data.rpsr_slim, _drug_cohort(data, names, role, quarters))
    return ms.top_counts(rows, "rpsr_cod", top_n)


def indication_counts(spark: SparkSession, data_dir: str, names: Sequence[str] | None = DEFAULT_DRUG,
                      role: str = "PS", quarters: Sequence[str] = (), top_n: int = 20) -> DataFrame:
    """What a drug cohort's cases were treated for: cases per cleaned indication term."""
    data = report_data(spark, data_dir)
    rows = co.restrict(data.indi_slim, _drug_cohort(data, names, role, quarters))
    return ms.top_counts(rows, "indi_pt", top_n)
