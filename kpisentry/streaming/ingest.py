"""Incremental ingest of export files into the typed export table.

Every micro-batch is reduced to lines not yet ingested, typed (malformed 4G rows
dropped, KPIs parsed) and written as its own partition, with a record of the files
it brought. A line is (source_file, line_no): reloaded files and lines split across
batches are added once. Lines of files without a record are new and looked up
nowhere; lines of recorded files are compared with the table's partitions of those
days before anything is parsed. A replayed batch overwrites its own partitions, so
restarts neither lose nor repeat rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kpisentry.config import KPI_COLUMNS
from kpisentry.functions import file_hour_label
from kpisentry.sources.exports import read_kpi_exports
from kpisentry.streaming.landing import read_or_empty

TYPED_SCHEMA = (
    "source_file string, line_no bigint, hour_key string, site string, site_id string, "
    "received_at timestamp, "
    + ", ".join(f"{c} string" for c in KPI_COLUMNS)
    + ", "
    + ", ".join(f"n_{c} double" for c in KPI_COLUMNS)
)
TYPED_COLUMNS = [c.split()[0] for c in TYPED_SCHEMA.split(", ")]


def _file_day() -> F.Column:
    return F.coalesce(F.substring(file_hour_label("source_file"), 1, 8), F.lit("unknown"))


def read_typed_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed export table (empty when nothing was ingested yet)."""
    return read_or_empty(spark, table_dir, f"{TYPED_SCHEMA}, batch_id bigint, file_day string")


def ingested_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which files have been ingested, by which batches, with how many lines (malformed ones included)."""
    return read_or_empty(spark, f"{table_dir}_files", "source_file string, n_lines bigint, batch_id bigint")


def ingest_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Add a batch's new lines to the typed export table and record its files."""
    spark = batch.sparkSession
    lines = batch.dropDuplicates(["source_file", "line_no"])
    files = lines.groupBy("source_file").agg(F.count("*").alias("n_lines"), F.first(_file_day()).alias("file_day"))
    earlier = ingested_files(spark, table_dir).where(F.col("batch_id") < batch_id)
    again = files.join(earlier.select("source_file").distinct(), "source_file", "left_semi")
    days = [r.file_day for r in again.select("file_day").distinct().collect()]
    if days:
        existing = read_typed_table(spark, table_dir).where((F.col("batch_id") < batch_id) & F.col("file_day").isin(days))
        existing = existing.join(again, "source_file", "left_semi").select("source_file", "line_no")
        lines = lines.join(existing, ["source_file", "line_no"], "left_anti")
    (
        read_kpi_exports(lines)
        .select(*TYPED_COLUMNS, _file_day().alias("file_day"))
        .hint("rebalance", F.col("file_day"))
        .write.mode("overwrite")
        .partitionBy("file_day")
        .parquet(os.path.join(table_dir, f"batch_id={batch_id}"))
    )
    files.select("source_file", "n_lines").write.mode("overwrite").parquet(f"{table_dir}_files/batch_id={batch_id}")


def start_ingest_stream(
    stream: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    writer = (
        stream.writeStream.foreachBatch(lambda df, batch_id: ingest_batch(df, batch_id, table_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
