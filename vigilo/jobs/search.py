"""Search jobs: enrichment from landed payloads, name resolution and batch search answers.

All searches of a request table are answered by one plan: requests are joined to the
vocabularies and report tables rather than looped over on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.functions import text as tx
from vigilo.functions.idlists import parse_id_list
from vigilo.operators import cohorts as co
from vigilo.operators import enrichment as en
from vigilo.operators import listings as ls
from vigilo.operators import marts
from vigilo.operators import matching as mt
from vigilo.operators import measures as ms
from vigilo.operators import search_counts as sc
from vigilo.session import share
from vigilo.sources.tables import ReportData, report_data


class SearchContext:
    """Requests, payloads and vocabularies of one data folder, derived lazily."""

    def __init__(self, spark: SparkSession, data_dir: str, requests: DataFrame | None = None,
                 payloads: DataFrame | None = None, data: ReportData | None = None,
                 drug_dict: DataFrame | None = None):
        self.data = data if data is not None else report_data(spark, data_dir)
        self._requests = requests
        self._payloads = payloads
        self._drug_dict = drug_dict

    @property
    def requests(self) -> DataFrame:
        return self._requests if self._requests is not None else self.data.table("search_requests")

    @property
    def payloads(self) -> DataFrame:
        return self._payloads if self._payloads is not None else self.data.table("api_payloads")

    def drug_dict(self) -> DataFrame:
        """The drug-name dictionary, materialised once: every matcher branch reads it."""
        if self._drug_dict is None:
            self._drug_dict = share(marts.drug_dictionary(self.data.drug_slim))
        return self._drug_dict

    def concepts_by_key(self) -> DataFrame:
        """Concept facts keyed by the trimmed lower-case payload query (latest fetch wins)."""
        c = en.drug_concepts(self.payloads, keep_fetch=True).withColumn("qkey", tx.query_key("query"))
        return (c.groupBy("qkey").agg(F.max(F.struct("fetched_at", "payload_id", "rxcui", "canonical", "related"))
                                      .alias("w"))
                .select("qkey", "w.rxcui", "w.canonical", "w.related"))

    def drug_reqs(self) -> DataFrame:
        return mt.drug_requests(self.requests)

    def resolved_drugs(self) -> DataFrame:
        return share(mt.resolve_drugs(self.drug_reqs(), self.drug_dict(), self.concepts_by_key()))

    def manufacturer_reqs(self) -> DataFrame:
        r = self.requests.where(F.col("kind") == "manufacturer").select(
            "request_id", tx.canonical_manufacturer(tx.strip("query")).alias("q"))
        return r.where(F.col("q") != "")

    def manufacturer_keys(self) -> DataFrame:
        d = marts.manufacturer_dictionary(self.data.demo_slim)
        return d.where(tx.not_blank("canonical_mfr")).select("canonical_mfr").distinct()

    def reaction_reqs(self) -> DataFrame:
        return (self.requests.where(F.col("kind") == "reaction")
                .select("request_id", tx.query_key("query").alias("q")).where(F.col("q") != ""))

    def reaction_scores(self) -> DataFrame:
        vocab = marts.reaction_vocabulary(self.data.reac_slim)
        return share(mt.search_reactions(self.reaction_reqs(), vocab, self.data.table("lay_synonyms")))

    def reaction_terms(self) -> DataFrame:
        return share(mt.select_reaction_terms(self.reaction_scores()))

    def resolved_manufacturers(self) -> DataFrame:
        return share(mt.resolve_manufacturers(self.manufacturer_reqs(), self.manufacturer_keys()))


# Enrichment.

def drug_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.drug_concepts(report_data(spark, data_dir).table("api_payloads"))


def drug_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.drug_classes(report_data(spark, data_dir).table("api_payloads"))


def drug_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.drug_approvals(report_data(spark, data_dir).table("api_payloads"))


def boxed_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.boxed_warnings(report_data(spark, data_dir).table("api_payloads"))


def drug_recalls(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.drug_recalls(report_data(spark, data_dir).table("api_payloads"))


def clinical_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.clinical_trials(report_data(spark, data_dir).table("api_payloads"))


def literature(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.literature(report_data(spark, data_dir).table("api_payloads"))


def drug_profile_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drug search: concept, class, approval and boxed-warning facts in one row."""
    data = report_data(spark, data_dir)
    return en.profile_enrichment(data.table("search_requests"), data.table("api_payloads"))


def concept_display_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed concept name turned into a short display name."""
    from vigilo.functions.display import display_name
    names = en.concept_names(report_data(spark, data_dir).table("api_payloads"))
    return names.withColumn("display", display_name(F.col("name"), F.col("query")))


def preferred_drug_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display name per drug search: a fitting concept name, else a cleaned concept name."""
    from vigilo.functions.display import display_name
    ctx = SearchContext(spark, data_dir)
    reqs = ctx.requests.where((F.col("kind") == "drug") & tx.not_blank("query")).select(
        "request_id", "query", tx.query_key("query").alias("q"))
    c = ctx.concepts_by_key()
    j = reqs.join(c, reqs["q"] == c["qkey"], "left")
    cands = F.filter(F.transform(F.concat(F.array(F.col("canonical")), F.coalesce("related", F.array())),
                                 lambda n: tx.strip(n)), lambda n: n.isNotNull() & (n != ""))
    q = F.col("q")
    fits = F.filter(cands, lambda n: (F.lower(n) == q) | (
        F.lower(n).contains(q) & ~n.rlike("[0-9]") & (F.length(n) <= 45)))
    base = F.when(tx.not_blank("canonical"), F.col("canonical")).otherwise(tx.strip("query"))
    fallback = display_name(base, tx.strip("query"))
    return j.select("request_id", F.coalesce(F.try_element_at(fits, F.lit(1)), fallback).alias("display"))


# Name resolution.

def match_drug_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = SearchContext(spark, data_dir)
    return mt.match_substring(ctx.drug_reqs(), ctx.drug_dict())


def match_drug_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = SearchContext(spark, data_dir)
    return mt.match_synonyms(ctx.drug_reqs(), ctx.drug_dict(), ctx.concepts_by_key())


def resolve_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    return SearchContext(spark, data_dir).resolved_drugs()


def resolve_manufacturers(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = SearchContext(spark, data_dir)
    return mt.resolve_manufacturers(ctx.manufacturer_reqs(), ctx.manufacturer_keys())


def search_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return SearchContext(spark, data_dir).reaction_scores()


def select_reaction_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return SearchContext(spark, data_dir).reaction_terms()


def fuzzy_match(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k best vocabulary entries per drug, manufacturer and reaction search."""
    ctx = SearchContext(spark, data_dir)
    drug_vocab = marts.drug_search_terms(ctx.drug_dict())
    mfr_vocab = ctx.manufacturer_keys().select(F.col("canonical_mfr").alias("term"))
    reac_vocab = marts.reaction_vocabulary(ctx.data.reac_slim).select(F.lower("pt").alias("term")).distinct()
    out = None
    for reqs, vocab in ((ctx.drug_reqs(), drug_vocab), (ctx.manufacturer_reqs(), mfr_vocab),
                        (ctx.reaction_reqs(), reac_vocab)):
        best = mt.fuzzy_top(reqs.select("q"), vocab, k)
        part = reqs.join(best, "q").select("request_id", "rank", F.col("term").alias("entry"), "score")
        out = part if out is None else out.unionByName(part)
    return out


def parse_case_id_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = report_data(spark, data_dir).table("search_requests")
    return reqs.select("request_id", parse_id_list(F.col("case_ids")).alias("ids"))


def cohort_by_case_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = SearchContext(spark, data_dir)
    reqs = ctx.requests.where(F.col("case_ids").isNotNull())
    ids = reqs.select("request_id", parse_id_list(F.col("case_ids")).alias("ids"))
    return co.batch_cohort_by_ids(ctx.data.drug_slim, ids, reqs)


# Batch answers.

def drug_search_batch(spark: SparkSession, data_dir: str, requests: DataFrame | None = None) -> DataFrame:
    """Per drug search: resolve names, build its cohort with its filters, rank its reactions."""
    ctx = SearchContext(spark, data_dir, requests)
    return drug_search_answers(ctx)


def drug_search_answers(ctx: SearchContext) -> DataFrame:
    searches = sc.SearchCounts(ctx.resolved_drugs(), "drugname", sc.mentions(ctx.data.drug_slim), ctx.requests)
    counted = searches.count(ctx.data.reac_slim.where(tx.not_blank("pt")), ["pt"]).join(
        ctx.requests.select("request_id", "top_n"), "request_id")
    return ms.rank_rows(counted, [F.desc("n_cases"), F.asc("pt")], F.col("top_n"), ["request_id"], "rank").select(
        "request_id", F.col("rank").cast("int").alias("rank"), "pt", "n_cases")


def manufacturer_search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manufacturer search: resolved keys, cohort size, deaths, serious cases, drugs, countries."""
    ctx = SearchContext(spark, data_dir)
    keys = ctx.resolved_manufacturers()
    n_keys = keys.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_keys"))
    searches = sc.SearchCounts(keys, "canonical_mfr", sc.with_roles(ctx.data.demo_slim, "canonical_mfr", ctx.data.drug_slim),
                               ctx.requests)
    kpi = ms.kpis_of_flags(searches.count(ms.case_flags(ctx.data.outc_slim), ms.FLAGS, "left"), ["request_id"]).select(
        "request_id", "cases", "deaths", "serious")
    drugs = (searches.count(ctx.data.drug_slim.where(tx.not_blank("drugname")), ["drugname"])
             .groupBy("request_id").agg(F.count(F.lit(1)).alias("unique_drugs")))
    countries = (searches.count(ctx.data.demo_slim.where(tx.not_blank("occr_country")), ["occr_country"])
                 .groupBy("request_id").agg(F.count(F.lit(1)).alias("countries")))
    out = n_keys.join(kpi, "request_id", "left").join(drugs, "request_id", "left").join(countries, "request_id", "left")
    z = F.lit(0).cast("bigint")
    return out.select("request_id", F.col("n_keys").cast("bigint").alias("n_keys"),
                      *[F.coalesce(F.col(c).cast("bigint"), z).alias(c)
                        for c in ("cases", "deaths", "serious", "unique_drugs", "countries")])


def id_lists(ctx: SearchContext, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cases whose ids the ``requests`` list, in the form of ``SearchCounts.lists``."""
    ids = requests.where("case_ids IS NOT NULL").select("request_id", parse_id_list(F.col("case_ids")).alias("ids"))
    role = F.coalesce("req_role", F.lit("*")).alias("role_key")
    found = co.batch_cohort_by_ids(ctx.data.drug_slim, ids, requests).join(co.requests_frame(requests), "request_id")
    return (found.select("primaryid", role, F.array("request_id").alias("list_ids")),
            requests.select(F.col("request_id").alias("list_id"), F.array("request_id").alias("request_ids")))


def request_lists(ctx: SearchContext) -> tuple[DataFrame, DataFrame]:
    """The cases behind every request, whatever its kind, in the form of ``SearchCounts.lists``.

    A drug search that resolves to no name uses the case ids that it lists, if any.
    """
    names, requests, data = ctx.resolved_drugs(), ctx.requests, ctx.data
    unnamed = requests.where("kind = 'drug'").join(names.select("request_id"), "request_id", "left_anti")
    parts = [sc.SearchCounts(names, "drugname", sc.mentions(data.drug_slim), requests).lists(),
             id_lists(ctx, requests.where("kind = 'cases'").unionByName(unnamed)),
             sc.SearchCounts(ctx.resolved_manufacturers(), "canonical_mfr",
                             sc.with_roles(data.demo_slim, "canonical_mfr", data.drug_slim), requests).lists(),
             sc.SearchCounts(ctx.reaction_terms(), "term", sc.with_roles(data.reac_slim, "pt", data.drug_slim), requests).lists()]
    members, lists = zip(*parts)
    return reduce(DataFrame.unionByName, members), reduce(DataFrame.unionByName, lists)


def case_listing_page(spark: SparkSession, data_dir: str, page_size: int = 100) -> DataFrame:
    """The cases behind every search request, newest event first, with position and page number."""
    ctx = SearchContext(spark, data_dir)
    listed = ls.request_listings(*request_lists(ctx), ctx.data, ls.CASE_TABLE_COLUMNS)
    page = F.floor((F.col("position") - 1) / page_size).cast("bigint") + 1
    return listed.select("request_id", "position", page.alias("page"), *ls.CASE_TABLE_COLUMNS)


class ReactionAnswers:
    """The answers to every reaction search; terms and matching cases are found once for all of them."""

    def __init__(self, ctx: SearchContext):
        self.ctx, self.terms = ctx, ctx.reaction_terms()
        self.searches = sc.SearchCounts(self.terms, "term", sc.with_roles(ctx.data.reac_slim, "pt", ctx.data.drug_slim), ctx.requests)

    def kpis(self) -> DataFrame:
        n_terms = self.terms.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_terms"))
        flagged = self.searches.count(ms.case_flags(self.ctx.data.outc_slim), ms.FLAGS, "left")
        out = n_terms.join(ms.kpis_of_flags(flagged, ["request_id"]), "request_id", "left")
        counts = ("cases", "deaths", "hospitalisations", "life_threatening", "serious")
        return out.select("request_id", F.col("n_terms").cast("bigint").alias("n_terms"),
                          *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in counts],
                          *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("death_pct", "serious_pct")])

    def top_drugs(self, cap: int = 10) -> DataFrame:
        drugs = self.ctx.data.drug_slim.where(tx.not_blank("drugname"))
        counted = self.searches.count(drugs, ["drugname"], in_role=True).join(
            self.ctx.requests.select("request_id", F.least(F.col("top_n"), F.lit(cap)).alias("lim")), "request_id")
        top = ms.rank_rows(counted, [F.desc("n_cases"), F.asc("drugname")], F.col("lim"), ["request_id"], "rank")
        # The fixed cap lets Spark drop most rows before they are shuffled.
        return top.where(F.col("rank") <= cap).select("request_id", F.col("rank").cast("int").alias("rank"), "drugname", "n_cases")

    def outcomes(self) -> DataFrame:
        counted = self.searches.count(self.ctx.data.outc_slim.where(tx.not_blank("outc_cod")), ["outc_cod"]).join(
            self.ctx.requests.select("request_id", "top_n"), "request_id")
        top = ms.rank_rows(counted, [F.desc("n_cases"), F.asc("outc_cod")], F.col("top_n"), ["request_id"])
        return top.select("request_id", "outc_cod", tx.outcome_label("outc_cod").alias("label"), "n_cases")

    def trend(self) -> DataFrame:
        quarters = self.ctx.data.case_quarters.where("year_q != ''")
        return self.searches.count(quarters, ["year_q"]).orderBy("request_id", "year_q")


def reaction_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reaction search: number of selected terms and its cohort's outcome numbers."""
    return ReactionAnswers(SearchContext(spark, data_dir)).kpis()


def reaction_top_drugs(spark: SparkSession, data_dir: str, cap: int = 10) -> DataFrame:
    """Per reaction search: drugs most often reported in its cases, at most min(top_n, 10)."""
    return ReactionAnswers(SearchContext(spark, data_dir)).top_drugs(cap)


def reaction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reaction search: outcome distribution of its cases with readable labels."""
    return ReactionAnswers(SearchContext(spark, data_dir)).outcomes()


def reaction_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reaction search: its cases per valid quarter."""
    return ReactionAnswers(SearchContext(spark, data_dir)).trend()
