"""Mover, disproportionality and estimate jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.functions import text as tx
from vigilo.operators import duplicates, enrichment, evidence, marts, signals
from vigilo.operators.term_clusters import term_clusters
from vigilo.sources.tables import ReportData, report_data


def trending_drugs(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Drugs whose case counts rose most between the last two quarters present."""
    return signals.trending(marts.fact_drug_quarter(ReportData(spark, data_dir).drug_slim), "drugname", top_n)


def trending_reactions(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Reaction terms whose case counts rose most between the last two quarters present."""
    return signals.trending(marts.fact_reaction_quarter(ReportData(spark, data_dir).reac_slim), "pt", top_n)


def mover_percent_change(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Drug movers with both counts and the percent change."""
    return signals.percent_movers(marts.fact_drug_quarter(ReportData(spark, data_dir).drug_slim), "drugname", top_n)


def disproportionality_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """PRR and chi-square screen of every drug and reaction pair reported in at least 3 cases."""
    data = ReportData(spark, data_dir)
    return signals.disproportionality(data.drug_slim, data.reac_slim)


def signal_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarter in which each drug and reaction pair first became a safety signal."""
    data = report_data(spark, data_dir)
    return signals.signal_onset(data.demo_slim, data.drug_slim, data.reac_slim)


def drug_interaction_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of ingredients with which a reaction is reported more often together than alone."""
    data = report_data(spark, data_dir)
    return signals.drug_interactions(data.drug_slim, data.reac_slim)


def time_to_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from the start of therapy to each reaction, as quartiles per primary suspect drug."""
    data = ReportData(spark, data_dir)
    return signals.time_to_onset(data.current_demo, data.pruned("drug"), data.pruned("ther"), data.reac_slim)


def suspected_duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of cases with different ids that probably describe the same event."""
    data = report_data(spark, data_dir)
    return duplicates.suspected_duplicates(data.demo_slim, data.drug_slim, data.reac_slim)


def late_expedited_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manufacturer how many of its 15-day expedited reports arrived late."""
    return evidence.late_expedited_reports(ReportData(spark, data_dir).raw("demo"))


def challenge_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases that improved when a drug was stopped and relapsed when it was restarted."""
    data = ReportData(spark, data_dir)
    return evidence.challenge_evidence(data.pruned("drug"), data.reac_slim)


def trend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarters in which a drug and reaction were reported far more often than before."""
    data = report_data(spark, data_dir)
    return evidence.trend_spikes(data.demo_slim, data.drug_slim, data.reac_slim)


def case_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each follow-up version of a case changed against the version before it."""
    data = ReportData(spark, data_dir)
    return evidence.case_version_changes({t: data.raw(t) for t in ("demo", "drug", "reac", "outc")})


def standard_drug_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard ingredient name of every spelling, strength and brand."""
    return evidence.standard_names(report_data(spark, data_dir).drug_slim)


def reaction_term_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reaction terms of similar meaning, so that a search for one also finds the others."""
    data = report_data(spark, data_dir)
    return term_clusters(data.drug_slim, data.reac_slim)


def class_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each drug's cases report a reaction, against the other drugs of its class."""
    data = report_data(spark, data_dir)
    payloads = data.table("api_payloads")
    classes = enrichment.drug_classes(payloads).where(tx.not_blank("class_name")).select(F.col("query").alias("rxcui"), "class_name")
    members = (enrichment.drug_concepts(payloads).select(tx.query_key("query").alias("drug"), "rxcui").join(classes, "rxcui")
               .select("class_name", "drug").distinct())
    return evidence.class_comparison(members, data.drug_slim, data.reac_slim)


def signal_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flagged signal in plain language, with the cases behind it."""
    data = report_data(spark, data_dir)
    found = signals.disproportionality(data.drug_slim, data.reac_slim)
    return evidence.signal_summaries(found, data.demo_slim, data.drug_slim, data.reac_slim, data.outc_slim)


def approx_drug_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct cases per drug name (HyperLogLog++, about 1% relative error)."""
    return signals.approx_case_counts(ReportData(spark, data_dir).drug_slim)


def approx_age_quartiles(spark: SparkSession, data_dir: str, n_drugs: int = 20) -> DataFrame:
    """Approximate age quartiles of the cases of the most reported drugs."""
    data = ReportData(spark, data_dir)
    top = marts.drug_summary(data.drug_slim).orderBy(F.desc("n_cases"), F.asc("drugname")).limit(n_drugs)
    return signals.approx_age_quartiles(data.drug_slim, data.demo_slim, top)
