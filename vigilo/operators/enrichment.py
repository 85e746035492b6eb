"""Flattening landed responses of public drug-information services into tables.

Responses arrive as ``(payload_id, source, query, fetched_at, payload)`` rows. For each
(source, query) only the latest fetch counts; when that fetch is NULL, empty or not valid
JSON the query yields nothing. Text fields missing inside a used payload read ''.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilo.functions import payloads as P
from vigilo.functions import text as tx


def latest_payloads(payloads: DataFrame, source: str) -> DataFrame:
    """The latest valid fetch per query of one source: query, fetched_at, payload_id, payload.

    The latest fetch is chosen by ``max(struct(fetched_at, payload_id, payload))``, a
    partial aggregate; its validity is then checked with ``try_parse_json``.
    """
    latest = (payloads.where(F.col("source") == source)
              .groupBy("query")
              .agg(F.max(F.struct("fetched_at", "payload_id", "payload")).alias("w"))
              .select("query", "w.fetched_at", "w.payload_id", "w.payload"))
    return latest.where(F.try_parse_json(F.col("payload")).isNotNull())


def _s(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def drug_concepts(payloads: DataFrame, keep_fetch: bool = False) -> DataFrame:
    """Concept id, canonical name and up to 12 related names per drug-name query."""
    p = latest_payloads(payloads, "concepts").withColumn("j", F.from_json("payload", P.CONCEPTS))
    groups = F.coalesce(F.col("j.drugGroup.conceptGroup"), F.array())
    first = F.try_element_at(F.filter(groups, lambda g: F.size(g["conceptProperties"]) > 0), F.lit(1))
    props = first["conceptProperties"]
    names = F.transform(F.slice(props, 1, 12), lambda c: c["name"])
    out = p.where(first.isNotNull()).select(
        "query",
        _s(F.try_element_at(props, F.lit(1))["rxcui"]).alias("rxcui"),
        _s(F.try_element_at(props, F.lit(1))["name"]).alias("canonical"),
        F.filter(names, lambda n: n.isNotNull() & (n != "")).alias("related"),
        "fetched_at", "payload_id")
    return out if keep_fetch else out.drop("fetched_at", "payload_id")


def concept_names(payloads: DataFrame) -> DataFrame:
    """Every concept name in every group of the latest valid concept fetch: (query, name)."""
    p = latest_payloads(payloads, "concepts").withColumn("j", F.from_json("payload", P.CONCEPTS))
    groups = F.coalesce(F.col("j.drugGroup.conceptGroup"), F.array())
    names = F.flatten(F.transform(groups, lambda g: F.transform(
        F.coalesce(g["conceptProperties"], F.array()), lambda c: c["name"])))
    return p.select("query", F.explode(names).alias("name")).where(F.col("name").isNotNull()).distinct()


def drug_classes(payloads: DataFrame, keep_fetch: bool = False) -> DataFrame:
    """Class name and type of the first class entry per concept id."""
    p = latest_payloads(payloads, "classes").withColumn("j", F.from_json("payload", P.CLASSES))
    first = F.try_element_at(F.col("j.rxclassDrugInfoList.rxclassDrugInfo"), F.lit(1))
    out = p.where(first.isNotNull()).select(
        "query",
        _s(first["rxclassMinConceptItem"]["className"]).alias("class_name"),
        _s(first["rxclassMinConceptItem"]["classType"]).alias("class_type"),
        "fetched_at", "payload_id")
    return out if keep_fetch else out.drop("fetched_at", "payload_id")


def drug_approvals(payloads: DataFrame, keep_fetch: bool = False) -> DataFrame:
    """Application, sponsor, first product and submission dates (by position) per drug name."""
    p = latest_payloads(payloads, "approvals").withColumn("j", F.from_json("payload", P.APPROVALS))
    r = F.try_element_at(F.col("j.results"), F.lit(1))
    prod = F.try_element_at(r["products"], F.lit(1))
    subs = r["submissions"]
    out = p.where(r.isNotNull()).select(
        "query",
        _s(r["application_number"]).alias("application_number"),
        _s(r["sponsor_name"]).alias("sponsor"),
        _s(prod["dosage_form"]).alias("dosage_form"),
        _s(prod["route"]).alias("route"),
        _s(prod["marketing_status"]).alias("marketing_status"),
        _s(F.try_element_at(subs, F.lit(-1))["submission_status_date"]).alias("first_approval_date"),
        _s(F.try_element_at(subs, F.lit(1))["submission_status_date"]).alias("latest_action_date"),
        "fetched_at", "payload_id")
    return out if keep_fetch else out.drop("fetched_at", "payload_id")


def boxed_warnings(payloads: DataFrame, keep_fetch: bool = False, snippet_len: int = 600) -> DataFrame:
    """First boxed warning of the first result per drug name, with a short snippet."""
    p = latest_payloads(payloads, "labels").withColumn("j", F.from_json("payload", P.LABELS))
    warning = F.try_element_at(F.try_element_at(F.col("j.results"), F.lit(1))["boxed_warning"], F.lit(1))
    out = p.select("query", warning.alias("warning"), "fetched_at", "payload_id").where(
        F.col("warning").isNotNull() & (F.col("warning") != ""))
    out = out.withColumn("snippet", F.when(
        F.length("warning") > snippet_len, F.concat(F.substring("warning", 1, snippet_len), F.lit("...")))
        .otherwise(F.col("warning")))
    out = out.select("query", "warning", "snippet", "fetched_at", "payload_id")
    return out if keep_fetch else out.drop("fetched_at", "payload_id")


def drug_recalls(payloads: DataFrame, limit: int = 5) -> DataFrame:
    """Up to ``limit`` recalls per drug name, in payload order."""
    p = latest_payloads(payloads, "recalls").withColumn("j", F.from_json("payload", P.RECALLS))
    rows = p.select("query", F.posexplode(F.slice(F.coalesce(F.col("j.results"), F.array()), 1, limit)))
    return rows.select(
        "query", (F.col("pos") + 1).cast("int").alias("position"),
        _s(F.col("col.recall_number")).alias("recall_number"),
        _s(F.col("col.classification")).alias("classification"),
        _s(F.col("col.reason_for_recall")).alias("reason"),
        _s(F.col("col.report_date")).alias("report_date"))


def clinical_trials(payloads: DataFrame, limit: int = 10) -> DataFrame:
    """Up to ``limit`` studies per drug name with shortened titles and registry links."""
    p = latest_payloads(payloads, "trials").withColumn("j", F.from_json("payload", P.TRIALS))
    rows = p.select("query", F.posexplode(F.slice(F.coalesce(F.col("j.studies"), F.array()), 1, limit)))
    nct = _s(F.col("col.protocolSection.identificationModule.nctId"))
    return rows.select(
        "query", (F.col("pos") + 1).cast("int").alias("position"),
        nct.alias("nct_id"),
        tx.shorten(_s(F.col("col.protocolSection.identificationModule.briefTitle")), 120, 117).alias("title"),
        _s(F.col("col.protocolSection.statusModule.overallStatus")).alias("status"),
        _s(F.col("col.protocolSection.statusModule.startDateStruct.date")).alias("start_date"),
        F.when(nct == "", F.lit("")).otherwise(F.concat(F.lit(P.TRIAL_LINK), nct)).alias("link"))


def literature(payloads: DataFrame, limit: int = 10) -> DataFrame:
    """Up to ``limit`` articles per search text; ids without a summary keep their row."""
    search = latest_payloads(payloads, "lit_search").withColumn("j", F.from_json("payload", P.LIT_SEARCH))
    ids = search.select("query", F.posexplode(
        F.slice(F.coalesce(F.col("j.esearchresult.idlist"), F.array()), 1, limit)))
    summary = latest_payloads(payloads, "lit_summary").select(
        "query", F.from_json("payload", P.LIT_SUMMARY)["result"].alias("summaries"))
    joined = ids.join(summary, "query", "left")
    item = F.from_json(F.try_element_at(F.col("summaries"), F.col("col")), P.LIT_ITEM)
    pmid = F.coalesce(F.col("col"), F.lit(""))
    return joined.select(
        "query", (F.col("pos") + 1).cast("int").alias("position"),
        pmid.alias("pmid"),
        tx.shorten(_s(item["title"]), 120, 117).alias("title"),
        _s(item["pubdate"]).alias("date"),
        F.concat(F.lit(P.PUBMED_LINK), pmid, F.lit("/")).alias("link"))


def _by_key(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per normalised query key: the latest fetch when spellings collide."""
    keyed = df.withColumn("qkey", tx.query_key("query"))
    return (keyed.groupBy("qkey").agg(F.max(F.struct("fetched_at", "payload_id", *cols)).alias("w"))
            .select("qkey", *[F.col(f"w.{c}").alias(c) for c in cols]))


def profile_enrichment(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per drug request: concept, class, approval and boxed-warning facts in one row."""
    reqs = requests.where((F.col("kind") == "drug") & tx.not_blank("query")).select(
        "request_id", tx.query_key("query").alias("qkey"))
    concepts = _by_key(drug_concepts(payloads, keep_fetch=True), ["rxcui", "canonical"])
    classes = _by_key(drug_classes(payloads, keep_fetch=True), ["class_name", "class_type"]).withColumnRenamed(
        "qkey", "rxkey")
    approvals = _by_key(drug_approvals(payloads, keep_fetch=True), ["sponsor", "application_number",
                                                                    "first_approval_date"])
    warnings = _by_key(boxed_warnings(payloads, keep_fetch=True), ["snippet"])
    out = (reqs.join(concepts, "qkey", "left")
           .withColumn("rxkey", tx.query_key("rxcui"))
           .join(classes, "rxkey", "left")
           .join(approvals, "qkey", "left")
           .join(warnings, "qkey", "left"))
    cols = ["rxcui", "canonical", "class_name", "class_type", "sponsor", "application_number",
            "first_approval_date", "snippet"]
    return out.select("request_id", *[_s(F.col(c)).alias(c) for c in cols])
