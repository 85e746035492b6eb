"""Ingesting landed extract files continuously and keeping current versions up to date.

Each landed file arrives as a Parquet file of its lines ``(path, line_no, line)``. A
micro-batch first stores its lines as a new version under a folder named after its batch
id (a replay adds a version; lines are keyed by path and line number, so repeats count
once), then re-derives the current-version tables from every stored
line: a later ``_new`` re-delivery can replace a file read earlier, so the file choice is
made over all landed files, and a late older version never beats a newer one because
curation is a maximum over versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vigilo.operators import curate
from vigilo.session import share
from vigilo.sources import store
from vigilo.sources.extracts import LINES_SCHEMA, parse_lines, split_tables


def start(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint: str,
          available_now: bool = True) -> StreamingQuery:
    state = state_dir.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        store.write_version(batch.dropDuplicates(["path", "line_no"]), f"{state}/lines/batch_id={batch_id}")
        lines = spark.read.schema(LINES_SCHEMA).parquet(*store.latest_per_child(spark, f"{state}/lines", "batch_id="))
        current = curate.current_tables(split_tables(share(parse_lines(lines, check_complete=False))))
        for name, df in current.items():
            store.write_version(df, f"{state}/current/{name}")

    reader = spark.readStream.schema(LINES_SCHEMA).option("recursiveFileLookup", "true").parquet(landing_dir)
    writer = reader.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current(spark: SparkSession, state_dir: str, table: str = "demo") -> DataFrame:
    """The newest complete current-version table written by the stream."""
    df = store.read_latest(spark, f"{state_dir.rstrip('/')}/current/{table}")
    if df is None:
        raise FileNotFoundError(f"no current {table} under {state_dir}")
    return df
