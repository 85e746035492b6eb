"""Adverse-event report analytics on Spark.

The package turns quarterly drug adverse-event report extracts into current-version
report tables, cleaned marts and cohort analytics, all as lazy DataFrame plans:

- ``vigilo.functions``: column expressions for cleaning, labels, similarity and payloads.
- ``vigilo.sources``: reading raw tables and landed extract files, writing marts.
- ``vigilo.operators``: curation, slim tables, cohorts, measures, marts, matching, enrichment.
- ``vigilo.plans``: multi-panel reports and batch search jobs built from the operators.
- ``vigilo.streaming``: Structured Streaming versions of search answering and extract ingest.
- ``vigilo.jobs``: ready-to-run jobs taking ``(spark, data_dir)`` and returning a DataFrame.
"""

__all__ = ["session"]
