"""Drop passages that recur across documents, variable fields aside, with SQL functions only.

Passages are whole lines and the sentences in them, so a sentence is found again whatever
stands around it. They are sorted into a tree of fixed depth, as log parsers do: first by
their number of tokens, then by their leading tokens, with numbers generalised. At a leaf,
passages are alike if they agree on everything but one variable field, a stretch of the
remaining tokens. A passage therefore has one template for each stretch that may vary.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilo.llm.tables import likely_matches

#: Leading tokens that lead to a leaf, and stretches of the rest of which one may vary.
LEADING = 3
FIELDS = 3


def drop_recurring_lines(docs: DataFrame, least_tokens: int = 3, long_tokens: int = 8,
                         short_documents: int = 10) -> DataFrame:
    """Return ``(doc_id, text, n_lines, n_dropped)`` for every row of ``docs``.

    A template recurs if passages of two documents have it. Passages of fewer than
    ``long_tokens`` tokens agree by chance, so any one token may vary but no more, and the
    template must occur in ``short_documents`` documents. At least ``least_tokens`` tokens
    have to agree. The first passage of a template stays, by id and then place; all others
    go. Where a line goes, a sentence in it stays if it is the first of its own template.
    A passage repeated within one document alone stays.

    Null texts stay null with 0 lines, other texts keep what remains in order. ``n_dropped``
    counts the lines of which nothing remains. Rows that repeat id and text count as one
    document and are treated alike.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    parsed = _passages(rows, least_tokens, long_tokens, short_documents).select(
        "leaf", "doc_id", "text_key", "place", "n_sentences", "long", F.explode("templates").alias("template"))

    # A template has a single leaf, so its passages are together already.
    document = [F.col("doc_id").isNull(), F.col("doc_id"), F.col("text_key")]
    template = Window.partitionBy("leaf", "template")
    counted = (parsed.withColumn("passage_no", F.rank().over(template.orderBy(*document, "place")))
               .withColumn("document_no", F.dense_rank().over(template.orderBy(*document)))
               .withColumn("documents", F.max("document_no").over(template)))
    recurring = counted.where(F.col("documents") >= F.when(F.col("long"), 2).otherwise(short_documents))
    is_line = _passage_of(F.col("place")) == 0
    of_line = F.sequence(F.col("place") + 1, F.col("place") + F.col("n_sentences"))
    again = F.col("passage_no") > 1
    dropped = (recurring.where(again | ~is_line)
               .groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
               .agg(F.flatten(F.collect_set(F.when(again & is_line, of_line))).alias("in_lines"),
                    F.collect_set(F.when(again & ~is_line, F.col("place"))).alias("alone"),
                    F.collect_set(F.when(~again, F.col("place"))).alias("firsts"))
               .select("id", "key", F.array_union("alone", F.array_except("in_lines", "firsts")).alias("places"))
               .where(F.size("places") > 0))

    rows, dropped = likely_matches(rows, "text_key", dropped, "key")
    found = rows.where("likely").join(
        dropped, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
    found = found.unionByName(rows.where("NOT likely"), allowMissingColumns=True)
    lines = F.split("text", "\n")
    cut = found.select("doc_id", "text", "places", F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
                       F.when(F.col("places").isNotNull(), F.transform(lines, _sentences)).alias("sentences"))
    every = F.flatten(F.transform("sentences", lambda line, i: F.transform(line, lambda _, j: _place(i, j + 1))))
    left = cut.withColumn("left", F.array_except(every, "places"))
    return left.select("doc_id", F.when(F.col("places").isNull(), F.col("text")).otherwise(_rest()).alias("text"), "n_lines",
                       F.when(F.col("places").isNull(), 0).otherwise(
                           F.col("n_lines") - F.size(F.array_distinct(F.transform("left", _line_of)))).alias("n_dropped"))


def _passages(rows: DataFrame, least_tokens: int, long_tokens: int, short_documents: int) -> DataFrame:
    """``(doc_id, text_key, place, n_sentences, long, leaf, templates)`` of the passages that may recur.

    All passages of a template share a leaf, so those whose leaf has too few passages are left out
    before their templates are counted. A short passage stands at two leaves, one for each half of
    its tokens, with the templates that keep that half.
    """
    # Words are compared by their hashes. A line has the words of its sentences.
    lines = (rows.select("doc_id", "text_key", F.regexp_replace("text", "[0-9]+", "#").alias("text"))
             .select("doc_id", "text_key", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
             .select("doc_id", "text_key", "line_no", F.transform(_sentences(F.col("line")), _tokens).alias("sentences")))
    # Passage 0 is the line; its sentences follow if there are several.
    line = F.array(F.flatten("sentences"))
    passages = lines.select(
        "doc_id", "text_key", "line_no", F.size("sentences").alias("n_sentences"),
        F.posexplode(F.when(F.size("sentences") > 1, F.concat(line, "sentences")).otherwise(line)).alias("passage", "tokens"))
    passages = passages.withColumn("long", F.size("tokens") >= long_tokens).withColumn(
        "stretches", F.when(F.col("long"), _stretches(F.col("tokens"))))
    at_leaves = passages.select(
        "doc_id", "text_key", _place(F.col("line_no"), F.col("passage")).alias("place"), "n_sentences", "long",
        F.inline(_leaves(F.col("tokens"), F.col("stretches"), least_tokens, long_tokens)))
    alike = F.count("*").over(Window.partitionBy("leaf"))
    return (at_leaves.withColumn("alike", alike)
            .where(F.col("alike") >= F.when(F.col("long"), 2).otherwise(short_documents)).drop("alike"))


def _place(line: Column, passage: Column) -> Column:
    """Line and passage as one number, in reading order."""
    return F.shiftleft(line.cast("long"), 32) + passage


def _line_of(place: Column) -> Column:
    return F.shiftright(place, 32).cast("int")


def _passage_of(place: Column) -> Column:
    return place.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")


def _rest() -> Column:
    """The sentences at the places ``left``, those of one line in one line."""
    def with_gap(place: Column, i: Column) -> Column:
        same = _line_of(F.get("left", i - 1)) == _line_of(place)
        gap = F.when(i == 0, "").when(same, " ").otherwise("\n")
        return F.concat(gap, F.get(F.get("sentences", _line_of(place)), _passage_of(place) - 1))

    return F.array_join(F.transform("left", with_gap), "")


def _sentences(line: Column) -> Column:
    """The sentences of a line; joined by single blanks they are the line again."""
    for mark in ".!?":
        line = F.replace(line, F.lit(f"{mark} "), F.lit(f"{mark}\n"))
    return F.split(line, "\n")


def _tokens(text: Column) -> Column:
    """Hashes of what runs of whitespace separate."""
    rare = "\t\v\f\r"
    has_rare = reduce(Column.__or__, [text.contains(blank) for blank in rare])
    blanks = F.when(has_rare, F.translate(text, rare, " " * len(rare))).otherwise(text)
    return F.transform(F.array_remove(F.split(blanks, " "), ""), lambda word: F.xxhash64(word))


def _stretches(tokens: Column) -> Column:
    """Hashes of the stretches behind the leading tokens."""
    def border(field: int) -> Column:
        return LEADING + F.floor((F.size(tokens) - LEADING) * field / FIELDS).cast("int")

    return F.array(*[F.xxhash64(F.slice(tokens, border(i) + 1, border(i + 1) - border(i))) for i in range(FIELDS)])


def _leaves(tokens: Column, stretches: Column, least_tokens: int, long_tokens: int) -> Column:
    """The leaves of a passage, each with hashes of templates: all tokens but for a field.

    The field is one of the ``stretches``, or any single token of a short passage.
    """
    n = F.size(tokens)
    half = F.floor(n / 2).cast("int")

    def leaf(key: Column, templates: Column) -> Column:
        return F.struct(key.alias("leaf"), templates.alias("templates"))

    def without_one(first: Column, last: Column) -> Column:
        return F.transform(F.sequence(first, last), lambda i: F.xxhash64(i, F.slice(tokens, 1, i), F.slice(tokens, i + 2, n)))

    others = [[stretches[j] for j in range(FIELDS) if j != i] for i in range(FIELDS)]
    return (F.when(n >= long_tokens, F.array(leaf(F.xxhash64(n, F.slice(tokens, 1, LEADING)),
                                                  F.array(*[F.xxhash64(F.lit(i), *rest) for i, rest in enumerate(others)]))))
            .when(n > least_tokens, F.array(
                leaf(F.xxhash64(n, F.lit(0), F.slice(tokens, 1, half)), without_one(half, n - 1)),
                leaf(F.xxhash64(n, F.lit(1), F.slice(tokens, half + 1, n)), without_one(F.lit(0), half - 1))))
            .when(n == least_tokens, F.array(leaf(F.xxhash64(n, tokens), F.array(F.lit(0).cast("long"))))))
