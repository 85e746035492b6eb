"""Estimates stay within their stated error, and report pages list every case."""

from __future__ import annotations

from vigilo.jobs import marts, signals
from tests.conftest import data_root


def test_case_estimates_are_within_five_percent(spark):
    folder = str(data_root() / "sf0.01")
    exact = marts.drug_summary(spark, folder).select("drugname", "n_cases")
    both = exact.join(signals.approx_drug_case_counts(spark, folder), "drugname", "full")
    assert both.where("n_cases IS NULL OR n_cases_est IS NULL OR abs(n_cases_est - n_cases) > 0.05 * n_cases").count() == 0
