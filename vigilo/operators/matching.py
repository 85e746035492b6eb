"""Name resolution as joins of a search table against a vocabulary table.

Searches arrive as rows ``(request_id, q)``:

- containment (vocabulary entry contains q) joins on the rarest character 3-gram of q,
  which any containing entry must share, then checks ``contains`` exactly;
- token-set similarity compares blocks of searches with blocks of entries, one search with a
  whole block at a time. Above ``MOST_COMPARED`` pairs a search with a threshold over
  ``GRAM_THRESHOLD`` joins on shared tokens and on the rare character pairs that near texts
  must share. Both ways are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilo.functions import similarity as sim
from vigilo.functions import text as tx
from vigilo.session import share

GRAM = 3
# Token-disjoint texts that score more than this always share a run of two characters.
GRAM_THRESHOLD = 80.0
SEARCHES_PER_BLOCK = 200
ENTRIES_PER_BLOCK = 8192
#: Pairs of a search and an entry that are compared in blocks, at some 100 to 200 ns each.
MOST_COMPARED = 100_000_000_000


def _grams(c: Column, n: int) -> Column:
    """All substrings of length ``n`` of ``c`` (empty when shorter)."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(c) - n + 1, F.lit(0))),
                       lambda i: F.substring(c, i, n))


def vocabulary_grams(vocab: DataFrame, term: str = "term") -> DataFrame:
    """(term, gram) for every distinct 1-, 2- and 3-gram of each distinct term."""
    t = F.col(term)
    grams = F.array_distinct(F.filter(F.concat(_grams(t, 1), _grams(t, 2), _grams(t, GRAM)),
                                      lambda g: F.length(g) > 0))
    return vocab.select(term).distinct().select(term, F.explode(grams).alias("gram"))


def containment_pairs(queries: DataFrame, vocab: DataFrame, q: str = "q", term: str = "term") -> DataFrame:
    """Distinct (q, term) where the term contains q literally; q must be non-empty.

    Each q is looked up through its least frequent 3-gram (or itself when shorter), so a
    common gram never fans a search out over the whole vocabulary.
    """
    vg = vocabulary_grams(vocab, term)
    freq = vg.groupBy("gram").agg(F.count(F.lit(1)).alias("df"))
    qs = queries.select(q).where(F.length(q) > 0).distinct()
    qc = F.col(q)
    qgrams = qs.select(q, F.explode(F.when(F.length(qc) >= GRAM, _grams(qc, GRAM))
                                    .otherwise(F.array(qc))).alias("gram"))
    # A gram no vocabulary entry has proves q matches nothing: it scores 0 and is kept.
    rated = qgrams.join(freq, "gram", "left").withColumn("df", F.coalesce("df", F.lit(0)))
    pick = rated.groupBy(q).agg(F.min(F.struct("df", "gram")).alias("p")).select(q, F.col("p.gram").alias("gram"))
    cand = pick.join(vg, "gram").select(q, term)
    return cand.where(F.col(term).contains(F.col(q))).distinct()


# Characters with their own histogram slot; everything else shares one slot.
HISTOGRAM_CHARS = "abcdefghijklmnopqrstuvwxyz0123456789 "


def _profile(c: Column, prefix: str) -> list[Column]:
    """Distinct tokens, length of their sorted text, and one count column per histogram slot."""
    toks = F.array_sort(sim.tokens(c))
    text = F.array_join(toks, " ")
    counts = [F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit(""))) for ch in HISTOGRAM_CHARS]
    other = F.length(text) - sum(counts[1:], counts[0])
    cols = [toks.alias(f"{prefix}t"), F.length(text).alias(f"{prefix}l")]
    cols += [x.alias(f"{prefix}h{i}") for i, x in enumerate([*counts, other])]
    return cols


def _bound_columns(q: str, term: str) -> list[Column]:
    """Exact lower and upper bounds of the token-set score of a profiled pair.

    With A, B the token sets, I = A & B and the sorted texts IA, IB: LCS(I, IA) = len(I)
    because I is a prefix of IA, so r(I, IA) and r(I, IB) follow from lengths alone, and
    LCS(IA, IB) is at most the overlap of their character histograms, which are those of
    the whole token texts of the two strings. Histograms are per distinct string; the
    per-pair overlap is plain column arithmetic inside generated code.
    """
    inter = F.array_intersect("qt", "tt")
    li = F.when(F.size(inter) > 0, F.length(F.array_join(inter, " "))).otherwise(F.lit(0))
    subset = (F.size(inter) > 0) & ((F.size(inter) == F.size("qt")) | (F.size(inter) == F.size("tt")))
    r_ia = F.when(li > 0, F.lit(200.0) * li / (li + F.col("ql"))).otherwise(F.lit(0.0))
    r_ib = F.when(li > 0, F.lit(200.0) * li / (li + F.col("tl"))).otherwise(F.lit(0.0))
    r_ab = _histogram_bound()
    lower = F.when(subset, F.lit(100.0)).otherwise(F.greatest(r_ia, r_ib))
    upper = F.when(subset, F.lit(100.0)).otherwise(F.greatest(r_ia, r_ib, r_ab))
    return [F.col(q), F.col(term), lower.alias("lower"), upper.alias("upper")]


def scored_candidates(queries: DataFrame, vocab: DataFrame, q: str = "q", term: str = "term",
                      threshold: float = 86.0) -> DataFrame:
    """(q, term, score) for every pair that scores ``threshold`` or more, which is over ``GRAM_THRESHOLD``.

    Candidates are pairs sharing a token plus token-disjoint pairs that share a rare character
    pair. Exact bounds computed in the JVM then drop pairs that cannot reach the threshold
    before the remaining pairs are scored in Python.
    """
    qp = queries.select(q).where(F.length(F.col(q)) > 0).distinct().select(q, *_profile(F.col(q), "q"))
    vp = vocab.select(term).where(F.col(term).isNotNull()).distinct().select(term, *_profile(F.col(term), "t"))
    qt = qp.select(q, F.explode("qt").alias("tok"))
    vt = vp.select(term, F.explode("tt").alias("tok"))
    shared_keys = qt.join(vt, "tok").select(q, term).distinct()
    shared = shared_keys.join(qp, q).join(vp, term).select(*_bound_columns(q, term))
    near = _near_pairs(qp, vp, q, term, threshold)
    cand = shared.unionByName(near).where(F.col("upper") >= F.lit(float(threshold)))
    return _score(cand, q, term).where(F.col("score") >= F.lit(float(threshold)))


def _rare_pairs(profiles: DataFrame, key: str, prefix: str, common: DataFrame, threshold: float) -> DataFrame:
    """(key, gram, len): the rarest character pairs of each text, enough to meet every near text.

    Turning a text of length a into one of length b that scores ``threshold`` or more takes
    x deletions and y insertions with x + y <= d * (a + b), d = 1 - threshold / 100. A deletion
    breaks two of the a - 1 character pairs and an insertion one, and 2x + y is largest for the
    shortest b, a * (1 - d) / (1 + d). So at least ``kept`` pairs survive, counted with repeats,
    and two texts share one of their ``a - kept`` rarest, in one order for all texts.
    """
    d = 1.0 - threshold / 100.0
    broken = 0.5 + 1.5 * d - (0.5 - 1.5 * d) * (1.0 - d) / (1.0 + d)
    size = F.col(f"{prefix}l")
    kept = F.greatest(F.lit(1), F.ceil(size * (1.0 - broken) - 1.0 - 1e-9)).cast("int")
    grams = (profiles.where(size > 1).select(key, size.alias("len"), kept.alias("kept"),
                                            F.explode(_grams(F.array_join(f"{prefix}t", " "), 2)).alias("gram"))
             .groupBy(key, "len", "kept", "gram").agg(F.count(F.lit(1)).alias("times")))
    numbered = grams.join(common, "gram", "left").select(
        key, "len", "kept", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("nth"),
        "gram", F.coalesce("df", F.lit(0)).alias("df"))
    rarest = Window.partitionBy(key).orderBy("df", "gram", "nth")
    return (numbered.withColumn("place", F.row_number().over(rarest))
            .where(F.col("place") <= F.col("len") - F.col("kept")).select(key, "len", "gram", "nth"))


def _near_pairs(qp: DataFrame, vp: DataFrame, q: str, term: str, threshold: float) -> DataFrame:
    """Bounds of the token-disjoint pairs that can score ``threshold``, met on rare character pairs."""
    common = (vp.select(F.explode(F.array_distinct(_grams(F.array_join("tt", " "), 2))).alias("gram"))
              .groupBy("gram").agg(F.count(F.lit(1)).alias("df")))
    mine = _rare_pairs(qp, q, "q", common, threshold).withColumnRenamed("len", "ql")
    theirs = _rare_pairs(vp, term, "t", common, threshold).withColumnRenamed("len", "tl")
    alike = F.lit(200.0) * F.least("ql", "tl") / (F.col("ql") + F.col("tl")) >= F.lit(float(threshold))
    met = mine.join(theirs, ["gram", "nth"]).where(alike).select(q, term).distinct()
    return (met.join(qp, q).join(vp, term).where(_histogram_bound() >= F.lit(float(threshold)))
            .where(F.size(F.array_intersect("qt", "tt")) == 0).select(*_bound_columns(q, term)))


def _histogram_bound() -> Column:
    slots = len(HISTOGRAM_CHARS) + 1
    overlap = sum((F.least(F.col(f"qh{i}"), F.col(f"th{i}")) for i in range(1, slots)),
                  F.least(F.col("qh0"), F.col("th0")))
    total = F.col("ql") + F.col("tl")
    return F.when(total > 0, F.lit(200.0) * overlap / total).otherwise(F.lit(0.0))


def _score(cand: DataFrame, q: str, term: str) -> DataFrame:
    """Exact scores: the bound when it is tight, the Python scorer otherwise."""
    return cand.select(q, term, F.when(F.col("lower") == F.col("upper"), F.col("lower"))
                       .otherwise(sim.token_set_similarity(q, term)).alias("score"))


def _blocks(rows: DataFrame, n_rows: int, size: int, names: dict[str, str]) -> DataFrame:
    """The rows in blocks of about ``size``: one row a block, with an array for each column (column: array name)."""
    cols = list(names)
    block = F.pmod(F.xxhash64(*cols), F.lit(-(-n_rows // size)))
    return rows.groupBy(block.alias("block")).agg(F.collect_list(F.struct(*cols)).alias("rows")).select(
        *[F.col("rows")[c].alias(names[c]) for c in cols])


def fuzzy_top(queries: DataFrame, vocab: DataFrame, k: int, threshold: float | None = None,
              q: str = "q", term: str = "term", text: str | None = None) -> DataFrame:
    """The k best-scoring vocabulary entries per search (ties by entry), rank 1..k.

    With ``text`` that column of the vocabulary is compared in place of the entry itself.
    Blocks of searches meet blocks of entries. A task compares a search with a whole block at
    once and keeps its best k, so only these are shuffled. A vocabulary and searches of more than
    ``MOST_COMPARED`` pairs meet on what near texts share, where the threshold allows it.
    """
    searches = share(queries.select(F.col(q).alias("q")).where(F.length("q") > 0).distinct())
    entries = share(vocab.select(F.col(term).alias("term"), F.col(text or term).alias("text"))
                    .where("term IS NOT NULL AND text IS NOT NULL").distinct())
    n_searches, n_entries = searches.count(), entries.count()
    if text is None and threshold is not None and threshold > GRAM_THRESHOLD and n_searches * n_entries > MOST_COMPARED:
        found = scored_candidates(searches, entries, threshold=threshold)
    else:
        pairs = _blocks(searches, max(n_searches, 1), SEARCHES_PER_BLOCK, {"q": "searches"}).crossJoin(
            _blocks(entries, max(n_entries, 1), ENTRIES_PER_BLOCK, {"term": "terms", "text": "texts"}))
        n_pairs = -(-n_searches // SEARCHES_PER_BLOCK) * -(-n_entries // ENTRIES_PER_BLOCK)
        tasks = max(1, min(n_pairs, 4 * queries.sparkSession.sparkContext.defaultParallelism), n_pairs // 100)
        found = pairs.repartition(tasks).mapInPandas(sim.best_entries(k, threshold or 0.0), "q string, term string, score double")
    best = Window.partitionBy("q").orderBy(F.desc("score"), F.asc("term"))
    return (found.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
            .select(F.col("q").alias(q), F.col("term").alias(term), "score", "rank"))


# Drug search.

def drug_requests(requests: DataFrame) -> DataFrame:
    """Drug searches with their key: (request_id, q), blank queries dropped."""
    return (requests.where(F.col("kind") == "drug").select("request_id", tx.query_key("query").alias("q"))
            .where(F.col("q") != ""))


def dictionary_keys(drug_dict: DataFrame) -> DataFrame:
    """(term, drugname) for each non-empty name key and ingredient key of the dictionary."""
    names = drug_dict.select(F.col("drugname_norm").alias("term"), "drugname")
    ais = drug_dict.select(F.col("prod_ai_norm").alias("term"), "drugname")
    return names.union(ais).where(F.col("term") != "").distinct()


def match_substring(reqs: DataFrame, drug_dict: DataFrame, q: str = "q") -> DataFrame:
    """(request_id, drugname) whose name key or ingredient key contains the search key."""
    keys = dictionary_keys(drug_dict)
    pairs = containment_pairs(reqs.select(F.col(q).alias("q")), keys.select("term"))
    return (reqs.select("request_id", F.col(q).alias("q")).join(pairs, "q")
            .join(keys, "term").select("request_id", "drugname").distinct())


def synonym_candidates(reqs: DataFrame, concepts_by_key: DataFrame) -> DataFrame:
    """(request_id, q) rows for the search itself, its canonical concept and related names."""
    own = reqs.select("request_id", "q")
    c = reqs.join(concepts_by_key, reqs["q"] == concepts_by_key["qkey"]).select(
        "request_id", F.explode(F.concat(F.array("canonical"), F.coalesce("related", F.array()))).alias("name"))
    more = c.select("request_id", tx.query_key("name").alias("q")).where(F.col("q") != "")
    return own.unionByName(more).distinct()


def match_synonyms(reqs: DataFrame, drug_dict: DataFrame, concepts_by_key: DataFrame) -> DataFrame:
    """(request_id, drugname) matched by the search, its concept name or a related name."""
    return match_substring(synonym_candidates(reqs, concepts_by_key), drug_dict)


def resolve_drugs(reqs: DataFrame, drug_dict: DataFrame, concepts_by_key: DataFrame,
                  threshold: float = 86.0, k: int = 12) -> DataFrame:
    """(request_id, drugname, tier): direct matches, else the thresholded fuzzy tier."""
    direct = match_synonyms(reqs, drug_dict, concepts_by_key).withColumn("tier", F.lit("direct"))
    unresolved = reqs.join(direct.select("request_id").distinct(), "request_id", "left_anti")
    keys = dictionary_keys(drug_dict)
    vocab = keys.select("term").distinct()
    best = fuzzy_top(unresolved.select("q"), vocab, k, threshold)
    fuzzy = (unresolved.join(best, "q").join(keys, "term")
             .select("request_id", "drugname").distinct().withColumn("tier", F.lit("fuzzy")))
    return direct.unionByName(fuzzy)


# Manufacturer search.

def resolve_manufacturers(reqs: DataFrame, keys: DataFrame, threshold: float = 85.0,
                          n_substring: int = 10, k: int = 10) -> DataFrame:
    """(request_id, canonical_mfr, tier, rank): exact, else substring, else fuzzy.

    ``reqs`` holds (request_id, q) with q already canonical; ``keys`` the distinct
    non-blank canonical keys.
    """
    vocab = keys.select(F.col("canonical_mfr").alias("term")).distinct()
    exact = reqs.join(vocab, reqs["q"] == vocab["term"]).select("request_id", "term")
    exact = exact.withColumn("tier", F.lit("exact")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("request_id").orderBy("term")).cast("int"))
    rest = reqs.join(exact.select("request_id").distinct(), "request_id", "left_anti")
    sub_pairs = containment_pairs(rest.select("q"), vocab)
    sub = rest.join(sub_pairs, "q").select("request_id", "term")
    sub = (sub.withColumn("rank", F.row_number().over(Window.partitionBy("request_id").orderBy("term")).cast("int"))
           .where(F.col("rank") <= n_substring).withColumn("tier", F.lit("substring")))
    rest2 = rest.join(sub.select("request_id").distinct(), "request_id", "left_anti")
    best = fuzzy_top(rest2.select("q"), vocab, k, threshold)
    fz = rest2.join(best, "q").select("request_id", "term", F.lit("fuzzy").alias("tier"), "rank")
    out = exact.unionByName(sub).unionByName(fz)
    return out.select("request_id", F.col("term").alias("canonical_mfr"), "tier", "rank")


# Reaction search.

def search_reactions(reqs: DataFrame, vocabulary: DataFrame, synonyms: DataFrame, limit: int = 20) -> DataFrame:
    """(request_id, rank, term, score) by exact, lay synonym, containment and fuzzy fill.

    ``reqs`` holds (request_id, q); ``vocabulary`` the distinct reaction terms ``pt``;
    ``synonyms`` the (phrase, fragment) table, a fixed small table that is broadcast.
    """
    voc = vocabulary.select(F.col("pt").alias("term"), F.lower("pt").alias("t"))
    qs = reqs.select("q").distinct()
    tvoc = voc.select("t").distinct()
    exact = qs.join(tvoc, qs["q"] == tvoc["t"]).select("q", "t", F.lit(100.0).alias("score"))
    frags = qs.join(F.broadcast(synonyms), qs["q"] == synonyms["phrase"]).select("q", "fragment")
    frag_hits = containment_pairs(frags.select(F.col("fragment").alias("q")).distinct(),
                                  tvoc.withColumnRenamed("t", "term"))
    lay = (frags.join(frag_hits.withColumnRenamed("q", "fragment"), "fragment")
           .select("q", F.col("term").alias("t"), F.lit(98.0).alias("score")))
    cont = containment_pairs(qs, tvoc.withColumnRenamed("t", "term")).where(F.col("term") != F.col("q"))
    extra = F.length("t") - F.length("q")
    cont = cont.select("q", F.col("term").alias("t"), F.greatest(
        F.lit(70.0), F.lit(90.0) - F.least(F.lit(20.0), F.lit(0.3) * extra)).alias("score"))
    direct = exact.unionByName(lay).unionByName(cont).join(voc, "t")
    # Candidates counted with repeats: one per (term, rule hit).
    counts = direct.groupBy("q").agg(F.count(F.lit(1)).alias("n"))
    short = qs.join(counts, "q", "left").where(F.coalesce("n", F.lit(0)) < limit).select("q")
    # Lower-case texts are compared, but equal scores are ordered by the original spelling.
    fuzzy = fuzzy_top(short, voc, limit, text="t").select("q", "term", "score")
    best = direct.select("q", "term", "score").unionByName(fuzzy).groupBy("q", "term").agg(F.max("score").alias("score"))
    w = Window.partitionBy("q").orderBy(F.desc("score"), F.asc("term"))
    top = best.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= limit)
    return reqs.join(top, "q").select("request_id", "rank", "term", F.round("score", 1).alias("score"))


def select_reaction_terms(scored: DataFrame, strong: float = 80.0) -> DataFrame:
    """(request_id, term): terms scoring at least ``strong``, else the rank-1 term."""
    w = Window.partitionBy("request_id")
    has_strong = F.max((F.col("score") >= strong).cast("int")).over(w)
    s = scored.withColumn("hs", has_strong)
    return s.where(((F.col("hs") == 1) & (F.col("score") >= strong)) | ((F.col("hs") == 0) & (F.col("rank") == 1))
                   ).select("request_id", "term")
