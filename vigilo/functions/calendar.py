"""The quarter dimension of a load: a range of ``YYYYQn`` labels built with Spark sequences."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.functions import text as tx

_LABEL = re.compile(r"^(\d{4})Q([1-4])$")


def quarter_index(label: str) -> int:
    """year * 4 + quarter - 1 of a ``YYYYQn`` label; anything else is an error."""
    m = _LABEL.match(label or "")
    if not m:
        raise ValueError(f"not a quarter label: {label!r}")
    return int(m.group(1)) * 4 + int(m.group(2)) - 1


def quarter_of(day: dt.date) -> str:
    return f"{day.year}Q{(day.month - 1) // 3 + 1}"


def quarter_calendar(demo: DataFrame, mode: str, start: str, end: str | None, as_of: str | None) -> DataFrame:
    """(year_q, present): the load's quarters and whether ``demo`` holds rows for each."""
    today = dt.date.fromisoformat(as_of) if as_of else dt.date.today()
    last = end or quarter_of(today)
    lo, hi = quarter_index(start), quarter_index(last)
    if mode == "full":
        if lo > hi:
            raise ValueError(f"quarter range reversed: {start} > {last}")
    elif mode == "recent":
        lo = max(lo, hi - 7)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    spark = demo.sparkSession
    idx = spark.range(lo, hi + 1).select(F.col("id").alias("i"))
    labels = idx.select(F.concat(F.floor(F.col("i") / 4).cast("string"), F.lit("Q"),
                                 (F.col("i") % 4 + 1).cast("string")).alias("year_q"))
    present = demo.select(tx.quarter_label("quarter").alias("year_q")).where(F.col("year_q") != "").distinct()
    flagged = present.withColumn("present", F.lit(True))
    return (labels.join(flagged, "year_q", "left")
            .select("year_q", F.coalesce("present", F.lit(False)).alias("present")).orderBy("year_q"))
