"""Landed quarterly extract files: choosing one file per table and parsing ``$`` lines.

Input is a table of file lines ``(path, line_no, line)`` with raw ISO-8859-1 bytes, as
landed from the quarterly archives. Parsing is all built-in Spark: paths are classified
with regular expressions, the preferred file of each (drop, quarter, table) is chosen with
a ``min(struct)`` aggregate, and every data line is aligned to its own file's header by
column name, so quarters with reordered, missing or renamed-case columns union cleanly.
"""

from __future__ import annotations

import sys

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigilo.sources.raw import RAW_COLUMNS, REPORT_TABLES

# Executor-side Python of this module travels with each task (pickled by value), so
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.BinaryType()),
])

_QUARTER_DIR = r"ae_ascii_([0-9]{4}Q[1-4])(_new)?/"


def classify_paths(lines: DataFrame) -> DataFrame:
    """One row per landed file: path, drop, quarter, table, is_new, in_ascii, name_rank.

    Files that are not one of the seven report tables of a quarter folder are dropped.
    """
    paths = lines.select("path").distinct()
    p = F.col("path")
    name = F.regexp_extract(p, r"([^/]+)$", 1)
    quarter = F.regexp_extract(p, _QUARTER_DIR, 1)
    table = F.lower(F.regexp_extract(name, r"^([A-Za-z]{4})", 1))
    yyq = F.concat(F.substring(quarter, 3, 2), F.lit("Q"), F.substring(quarter, 6, 1))
    base = F.concat(F.upper(table), yyq)
    name_rank = (F.when(name == F.concat(base, F.lit(".txt")), 0)
                 .when(name == F.concat(base, F.lit("_new.txt")), 1)
                 .when(name == F.lower(F.concat(base, F.lit(".txt"))), 2)
                 .when(name == F.lower(F.concat(base, F.lit("_new.txt"))), 3)
                 .otherwise(4))
    return paths.select(
        "path",
        F.regexp_extract(p, r"landing/([^/]+)/", 1).alias("drop"),
        quarter.alias("quarter"),
        table.alias("table"),
        (F.regexp_extract(p, _QUARTER_DIR, 2) == "_new").alias("is_new"),
        p.rlike(_QUARTER_DIR + r"ascii/[^/]+$").alias("in_ascii"),
        name_rank.alias("name_rank"),
    ).where((F.col("quarter") != "") & F.col("table").isin(*REPORT_TABLES))


def choose_files(files: DataFrame) -> DataFrame:
    """The preferred file per (drop, quarter, table).

    A ``_new`` folder beats the rest, then a file inside ``ascii/`` beats one at the folder
    root, then the canonical file name, its ``_new`` form, their lower-case forms and
    anything else; the smallest path breaks remaining ties.
    """
    pref = F.struct((~F.col("is_new")).alias("a"), (~F.col("in_ascii")).alias("b"),
                    F.col("name_rank").alias("c"), F.col("path").alias("path"))
    return (files.groupBy("drop", "quarter", "table").agg(F.min(pref).alias("w"))
            .select("drop", "quarter", "table", F.col("w.path").alias("path")))


def completeness_guard(chosen: DataFrame) -> DataFrame:
    """(drop, quarter, ok) where ok raises an error when a quarter lacks one of the seven tables."""
    n = chosen.groupBy("drop", "quarter").agg(F.countDistinct("table").alias("n_tables"))
    msg = F.concat(F.lit("extract drop "), F.col("drop"), F.lit(" quarter "), F.col("quarter"),
                   F.lit(" lacks one of the seven report files"))
    return n.select("drop", "quarter", F.when(F.col("n_tables") < len(REPORT_TABLES), F.raise_error(msg))
                    .otherwise(F.lit(True)).alias("ok"))


def decode_lines(lines: DataFrame) -> DataFrame:
    """(path, line_no, text): ISO-8859-1 text without a final carriage return; copies removed."""
    return lines.dropDuplicates(["path", "line_no"]).select(
        "path", "line_no", F.regexp_replace(F.decode("line", "ISO-8859-1"), "\r$", "").alias("text"))


def _split(text: Column) -> Column:
    return F.split(text, r"\$", -1)


def parse_lines(lines: DataFrame, check_complete: bool = True) -> DataFrame:
    """(table, quarter, m) of every data line of the chosen files, ``m`` mapping column to text."""
    files = classify_paths(lines)
    chosen = choose_files(files)
    if check_complete:
        guard = completeness_guard(chosen)
        chosen = chosen.join(guard, ["drop", "quarter"]).where(F.col("ok")).drop("ok")
    text = decode_lines(lines.join(chosen.select("path"), "path", "left_semi")).join(chosen, "path")
    first = text.where(F.col("line_no") == 1)
    trailing = F.col("text").endswith("$")
    htext = F.when(trailing, F.expr("substring(text, 1, length(text) - 1)")).otherwise(F.col("text"))
    header = first.select("path", trailing.alias("trailing"), F.transform(
        _split(htext), lambda h: F.lower(F.regexp_replace(h, r"^\s+|\s+$", ""))).alias("names"))
    data = text.where(F.col("line_no") > 1).join(header, "path")
    body = F.when(F.col("trailing") & F.col("text").endswith("$"),
                  F.expr("substring(text, 1, length(text) - 1)")).otherwise(F.col("text"))
    fields = data.select("table", "quarter", "path", "line_no", "names", _split(body).alias("vals"))
    return fields.select(
        "table", "quarter",
        F.map_from_entries(F.filter(F.arrays_zip(F.col("names").alias("k"), F.col("vals").alias("v")),
                                    lambda e: e["k"].isNotNull() & (e["k"] != ""))).alias("m"))


def split_tables(parsed: DataFrame) -> dict[str, DataFrame]:
    """The seven raw report tables (all strings, plus ``quarter``) from parsed lines."""
    out = {}
    for t in REPORT_TABLES:
        cols = [F.nullif(F.try_element_at(F.col("m"), F.lit(c)), F.lit("")).alias(c) for c in RAW_COLUMNS[t]]
        out[t] = parsed.where(F.col("table") == t).select(*cols, "quarter")
    return out


def parse_tables(lines: DataFrame, check_complete: bool = True) -> dict[str, DataFrame]:
    """The seven raw report tables from landed file lines."""
    return split_tables(parse_lines(lines, check_complete))


# Archives.

ARCHIVE_LINES_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.BinaryType()),
])


def _unzip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for archive, content in zip(pdf["path"], pdf["content"]):
            rows = []
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                for member in zf.namelist():
                    if member.endswith("/"):
                        continue
                    with zf.open(member) as fh:
                        for i, ln in enumerate(fh, 1):
                            rows.append((archive, member, i, ln[:-1] if ln.endswith(b"\n") else ln))
                            if len(rows) >= 50_000:
                                yield pd.DataFrame(rows, columns=["archive", "path", "line_no", "line"])
                                rows = []
            if rows:
                yield pd.DataFrame(rows, columns=["archive", "path", "line_no", "line"])


def unpack_archives(archives: DataFrame, landing_prefix: str = "landing") -> DataFrame:
    """Unzip archives read with the ``binaryFile`` source into file lines on the executors.

    Each archive is one task's input (archives are the unit of delivery), and its lines
    stream out in bounded batches. ``path`` becomes ``<prefix>/<drop>/<member>`` where
    the drop is the archive's folder name, so the result feeds ``parse_tables``.
    """
    unpacked = archives.select("path", "content").mapInPandas(_unzip, ARCHIVE_LINES_SCHEMA)
    drop = F.regexp_extract("archive", r"([^/]+)/[^/]+$", 1)
    return unpacked.select(
        F.concat_ws("/", F.lit(landing_prefix), drop, F.col("path")).alias("path"), "line_no", "line")
