"""The operators of this package applied to whole tables of a data folder.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality), ``pages`` (page_id, url, html)
and ``benchmark`` (item_id, text) as Parquet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.llm import (
    benchmark_tiles,
    curriculum,
    language,
    line_templates,
    page_text,
    personal_data,
    secret_formats,
    set_join,
    sketches,
    text_quality,
    virtual_slots,
)
from vigilo.session import work_folder

SHARDS = 24
#: Documents count as good from this score.
GOOD_SCORE = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that other documents have too, numbers and one field aside."""
    return line_templates.drop_recurring_lines(_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many e-mail addresses, IP addresses, cards and phones, and where they are."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))
    listed = F.filter("spans", lambda s: s["kind"].isin(*personal_data.ALWAYS))
    return found.select(
        "doc_id", *[_number("spans", kind) for kind in personal_data.ALWAYS],
        F.sha2(_places(listed), 256).alias("base_sha256"), _places(F.col("spans")).alias("spans"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it is covered."""
    return benchmark_tiles.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many assigned secrets, access keys and hex keys, and where they are."""
    found = secret_formats.find_secrets(_table(spark, data_dir, "documents"))
    listed = F.filter("secrets", lambda s: s["kind"].isin(*secret_formats.KINDS))
    return found.select(
        "doc_id", *[_number("secrets", kind) for kind in secret_formats.KINDS],
        F.sha2(_places(listed), 256).alias("base_sha256"), _places(F.col("secrets")).alias("spans"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, in the order it reads them."""
    return (curriculum.place_documents(_table(spark, data_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "position"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document and its place there; ``law`` says that shards have equal bytes."""
    folder = work_folder(spark, f"shard-map-{uuid.uuid4().hex}")
    placed = virtual_slots.shard_rows(_table(spark, data_dir, "documents"), SHARDS, folder)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles, named by their smallest id."""
    return set_join.near_duplicate_classes(_table(spark, data_dir, "documents"), size=4, percent=85)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and an edited copy, and how alike these and the next one are."""
    compared = sketches.compare_with_edits(_table(spark, data_dir, "documents"))
    own, edited, following = (F.col(c) for c in ("fingerprint", "edited_fingerprint", "next_fingerprint"))
    return compared.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        _hexadecimal(own).alias("fingerprint"), _hexadecimal(edited).alias("edited_fingerprint"),
        sketches.likeness(own, edited).alias("near_edited"), sketches.likeness(own, following).alias("near_next"),
        sketches.containment(edited, own).alias("edited_in_text"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language.learn_languages(docs.where("NOT held_out AND doc_id IS NOT NULL"))
    return (language.predict_languages(docs.select("doc_id", "held_out", "text"), model)
            .select("doc_id", "held_out", "lang_pred", "score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is a good one, learned from four fifths of those marked as good."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    known = docs.where("NOT held_out AND doc_id IS NOT NULL")
    good = _table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    model = text_quality.learn_quality(known, good)
    return (text_quality.score_quality(docs, model)
            .select("doc_id", "held_out", "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page, laid out in lines."""
    return page_text.extract_text(_table(spark, data_dir, "pages")).select("page_id", "url", "text")


def _number(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _places(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _hexadecimal(fingerprint: Column) -> Column:
    return F.lower(F.array_join(F.transform(fingerprint, lambda h: F.hex(h)), ","))
