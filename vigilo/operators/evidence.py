"""What follow-ups, rechallenges, deadlines and sudden rises say about a drug or a sender."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilo.functions import text as tx
from vigilo.operators import curate
from vigilo.session import share

#: Days that a manufacturer has to send an expedited report.
EXPEDITED_DAYS = 15
#: Quarters before a quarter that it is compared with.
HISTORY = 8


def _code(c: str) -> Column:
    return F.upper(tx.strip(c))


def late_expedited_reports(demo: DataFrame) -> DataFrame:
    """Per manufacturer how many expedited reports arrived after the deadline.

    ``demo`` holds all versions, as each has its own deadline. Columns: canonical_mfr, reports,
    dated (both days known, in order), late, late_pct (null if none is dated) and max_days.
    """
    known = demo.select("primaryid", tx.canonical_manufacturer("mfr_sndr").alias("canonical_mfr"), _code("rept_cod").alias("kind"),
                        *[F.nullif(tx.strip(c), F.lit("")).alias(c) for c in ("mfr_dt", "fda_dt")])
    waited = F.date_diff(tx.full_date("fda_dt"), tx.full_date("mfr_dt"))
    reports = (known.where("kind = 'EXP' AND canonical_mfr != ''").drop("kind").distinct()
               .withColumn("days", F.when(waited >= 0, waited)))
    counted = reports.groupBy("canonical_mfr").agg(
        F.count(F.lit(1)).alias("reports"), F.count("days").alias("dated"), F.count_if(F.col("days") > EXPEDITED_DAYS).alias("late"),
        F.max("days").cast("bigint").alias("max_days"))
    return counted.select("canonical_mfr", "reports", "dated", "late",
                          (F.try_divide("late", "dated") * 100.0).alias("late_pct"), "max_days")


def challenge_evidence(current_drug: DataFrame, reac_slim: DataFrame) -> DataFrame:
    """Per ingredient and reaction the cases that improved without the drug and relapsed with it.

    Only primary and secondary suspects count. A result other than Y or N is unknown.
    ``both_positive`` asks for one record that has both; the other numbers take any record.
    """
    stopped, restarted = _code("dechal"), _code("rechal")
    tests = {"dechal_known": stopped.isin("Y", "N"), "dechal_positive": stopped == "Y", "rechal_known": restarted.isin("Y", "N"),
             "rechal_positive": restarted == "Y", "both_positive": (stopped == "Y") & (restarted == "Y")}
    records = current_drug.where(_code("role_cod").isin("PS", "SS")).select(
        "primaryid", tx.search_key(tx.clean_name("prod_ai")).alias("ingredient"),
        *[F.coalesce(test, F.lit(False)).alias(name) for name, test in tests.items()])
    cases = (records.where(tx.not_blank("ingredient")).groupBy("primaryid", "ingredient")
             .agg(*[F.bool_or(name).alias(name) for name in tests]))
    reactions = reac_slim.where(F.col("pt_norm") != "").select("primaryid", "pt_norm").distinct()
    return cases.join(reactions, "primaryid").groupBy("ingredient", "pt_norm").agg(
        F.count(F.lit(1)).alias("n_cases"), *[F.count_if(name).alias(name) for name in tests])


def trend_spikes(demo_slim: DataFrame, drug_slim: DataFrame, reac_slim: DataFrame, least: int = 3) -> DataFrame:
    """Quarters in which a drug and reaction were reported far more often than in the HISTORY before.

    A spike has ``least`` cases and lies over the mean plus three standard deviations of its
    history, compared in whole numbers so that rounding decides nothing. Quarters without the
    pair count as 0; those with a shorter history are never spikes.
    """
    filed = demo_slim.where(F.col("year_q") != "").select("primaryid", "year_q").distinct()
    # One row for every calendar quarter in the data.
    numbered = filed.select("year_q").distinct().withColumn("q", F.row_number().over(Window.orderBy("year_q")))
    drugs = drug_slim.where(tx.not_blank("drugname")).select("primaryid", "drugname").distinct()
    reactions = reac_slim.where(tx.not_blank("pt")).select("primaryid", "pt").distinct()
    counts = (drugs.join(reactions, "primaryid").join(filed, "primaryid").groupBy("drugname", "pt", "year_q")
              .agg(F.count(F.lit(1)).alias("n_cases")).join(F.broadcast(numbered), "year_q"))
    history = Window.partitionBy("drugname", "pt").orderBy("q").rangeBetween(-HISTORY, -1)
    n, total = F.col("n_cases"), F.col("total")
    spread = HISTORY * F.col("squares") - total * total  # the variance times HISTORY squared
    above = HISTORY * n - total
    return (counts.withColumns({"total": F.coalesce(F.sum("n_cases").over(history), F.lit(0)),
                                "squares": F.coalesce(F.sum(n * n).over(history), F.lit(0))})
            .where((F.col("q") > HISTORY) & (n >= least) & (above > 0) & (above * above > 9 * spread))
            .select("drugname", "pt", "year_q", "n_cases", (total / HISTORY).alias("mean"), (F.sqrt(spread) / HISTORY).alias("sd")))


def case_version_changes(raw: dict[str, DataFrame]) -> DataFrame:
    """What each follow-up version of a case added and removed against the version before it.

    ``raw`` holds all versions of demo, drug, reac and outc. Versions are ordered as curation
    ranks them. Columns: caseid, primaryid, previous_primaryid, and sorted arrays of the drugs,
    reactions and outcomes added and removed.
    """
    ranked = (raw["demo"].where("caseid IS NOT NULL").select("caseid", "primaryid", "quarter", tx.case_version("caseversion").alias("version"))
              .groupBy("caseid", "primaryid").agg(F.max(F.struct("version", "quarter", "primaryid")).alias("rank")))
    before = Window.partitionBy("caseid").orderBy("rank")
    follow_ups = ranked.withColumn("previous_primaryid", F.lag("primaryid").over(before)).where("previous_primaryid IS NOT NULL").drop("rank")
    compared = follow_ups.select("primaryid").union(follow_ups.select("previous_primaryid")).distinct()
    values = {"drugs": ("drug", tx.search_key(tx.clean_name("drugname"))), "reactions": ("reac", tx.search_key(tx.clean_name("pt"))),
              "outcomes": ("outc", _code("outc_cod"))}
    out = follow_ups
    for name, (table, value) in values.items():
        # A version has few values, so its set stays small.
        sets = (raw[table].join(compared, "primaryid", "left_semi").select("primaryid", value.alias("value")).where(tx.not_blank("value"))
                .groupBy("primaryid").agg(F.collect_set("value").alias("held")))
        out = (out.join(sets.withColumnRenamed("held", "now"), "primaryid", "left")
               .join(sets.select(F.col("primaryid").alias("previous_primaryid"), F.col("held").alias("then")), "previous_primaryid", "left"))
        now, then = (F.coalesce(c, F.array().cast("array<string>")) for c in ("now", "then"))
        out = out.withColumns({f"{name}_added": F.array_sort(F.array_except(now, then)),
                               f"{name}_removed": F.array_sort(F.array_except(then, now))}).drop("now", "then")
    return out.select("caseid", "primaryid", "previous_primaryid", *[f"{n}_{how}" for n in values for how in ("added", "removed")])


def standard_names(drug_slim: DataFrame) -> DataFrame:
    """Map every drug name to the ingredient that most of its cases record.

    A name without any ingredient stands for itself. Columns: drugname_norm, standard_name,
    n_cases of the name and standard_cases of all names with the same standard name.
    """
    named = drug_slim.where(F.col("drugname_norm") != "").select("primaryid", "drugname_norm", "prod_ai_norm").distinct()
    votes = named.where(F.col("prod_ai_norm") != "").groupBy("drugname_norm", "prod_ai_norm").agg(F.count(F.lit(1)).alias("n"))
    # The most cases win, then the first name in text order.
    most = votes.groupBy("drugname_norm").agg(F.min(F.struct((-F.col("n")).alias("n"), "prod_ai_norm")).alias("best"))
    cases = named.groupBy("drugname_norm").agg(F.count_distinct("primaryid").alias("n_cases"))
    names = cases.join(most, "drugname_norm", "left").select(
        "drugname_norm", F.coalesce("best.prod_ai_norm", "drugname_norm").alias("standard_name"), "n_cases")
    totals = (named.select("primaryid", "drugname_norm").join(names, "drugname_norm").groupBy("standard_name")
              .agg(F.count_distinct("primaryid").alias("standard_cases")))
    return names.join(totals, "standard_name").select("drugname_norm", "standard_name", "n_cases", "standard_cases")


def class_comparison(members: DataFrame, drug_slim: DataFrame, reac_slim: DataFrame, least: int = 3) -> DataFrame:
    """How often each drug's cases report a reaction, against the other drugs of its class.

    ``members`` holds (class_name, drug); cases are those with the drug as primary suspect. A
    drug's peers are the cases of its class that are not its own, so their numbers are those of the
    class less those of the drug, and no two drugs have to be compared. One row per class,
    drug and reaction with at least ``least`` cases.
    """
    named = drug_slim.where("role_cod = 'PS'").select("primaryid", F.col("drugname_norm").alias("drug")).distinct()
    cases = share(members.join(named, "drug"))
    terms = reac_slim.where(F.col("pt_norm") != "").select("primaryid", "pt_norm").distinct()
    reported = share(cases.join(terms, "primaryid"))

    def count(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.count_distinct("primaryid").alias(name))

    both = (count(reported, ["class_name", "drug", "pt_norm"], "n_cases").where(F.col("n_cases") >= least)
            .join(count(cases, ["class_name", "drug"], "drug_cases"), ["class_name", "drug"])
            .join(count(cases, ["class_name"], "class_cases"), "class_name")
            .join(count(reported, ["class_name", "pt_norm"], "class_n"), ["class_name", "pt_norm"]))
    found = both.withColumns({"rate": F.col("n_cases") / F.col("drug_cases"), "peer_cases": F.col("class_cases") - F.col("drug_cases")})
    found = found.withColumn("peer_rate", F.try_divide(F.col("class_n") - F.col("n_cases"), F.col("peer_cases")))
    return found.select("class_name", "drug", "pt_norm", "drug_cases", "n_cases", "rate", "peer_cases", "peer_rate",
                        F.try_divide("rate", "peer_rate").alias("ratio"))


def signal_summaries(signals: DataFrame, demo_slim: DataFrame, drug_slim: DataFrame, reac_slim: DataFrame,
                     outc_slim: DataFrame) -> DataFrame:
    """The cases behind every flagged signal, in numbers and in a sentence or two.

    ``signals`` are rows of the disproportionality screen; those without a signal are left out.
    """
    flagged = signals.where("signal").select("drugname", "pt", F.col("a").alias("n_cases"), "prr", "chi2")
    suspect = F.max(F.col("role_cod").isin("PS", "SS").cast("int"))
    drugs = (drug_slim.join(flagged, "drugname", "left_semi").groupBy("primaryid", "drugname")
             .agg(F.coalesce(suspect, F.lit(0)).alias("suspect")))
    reactions = reac_slim.join(flagged, "pt", "left_semi").select("primaryid", "pt").distinct()
    outcomes = outc_slim.groupBy("primaryid").agg(F.max((F.col("outc_cod") == "DE").cast("int")).alias("died"), F.lit(1).alias("serious"))
    valid = F.when(F.col("year_q") != "", F.col("year_q"))
    filed = demo_slim.groupBy("primaryid").agg(F.min(valid).alias("from_q"), F.max(valid).alias("to_q"))
    cases = (drugs.join(reactions, "primaryid").join(flagged.select("drugname", "pt"), ["drugname", "pt"], "left_semi")
             .join(outcomes, "primaryid", "left").join(filed, "primaryid", "left"))
    facts = cases.groupBy("drugname", "pt").agg(
        F.sum("suspect").alias("suspect_cases"), *[F.coalesce(F.sum(c), F.lit(0)).alias(name) for c, name in (("died", "deaths"), ("serious", "serious"))],
        F.min("from_q").alias("first_quarter"), F.max("to_q").alias("last_quarter"))
    died = F.when(F.col("deaths") == 0, "None of these patients was reported to have died.").when(
        F.col("deaths") == 1, "1 of these patients was reported to have died.").otherwise(
        F.format_string("%d of these patients were reported to have died.", "deaths"))
    text = F.concat(
        F.format_string("%d reports name both the drug %s and the reaction %s. ", "n_cases", "drugname", "pt"), died,
        F.format_string(" The reaction is reported %.1f times as often with the drug as without it. ", "prr"),
        F.lit("Such a difference is a reason to look closer; it does not show what led to the reaction."))
    return flagged.join(facts, ["drugname", "pt"]).select(
        "drugname", "pt", "n_cases", "prr", "chi2", "suspect_cases", "deaths", "serious", "first_quarter", "last_quarter", text.alias("summary"))
