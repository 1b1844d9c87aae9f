"""The current site-hour table, kept up to date by merging delivery batches.

The table holds one row per (raw site, cell, hour): the latest delivery. It
is partitioned by the hour key's day, so a merge rewrites only the days the
batch touches. Choosing the latest delivery is associative, commutative and
idempotent, so batches may arrive in any order or split, and re-merging a
batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpisentry.config import KPI_COLUMNS
from kpisentry.operators.current import CURRENT_COLUMNS, current_site_hours
from kpisentry.session import checkpoint_root
from kpisentry.streaming.landing import read_or_empty

CURRENT_SCHEMA = (
    "site string, cell string, hour_key string, source_file string, line_no bigint, "
    "received_at timestamp, " + ", ".join(f"{c} string" for c in KPI_COLUMNS)
)


def _part() -> F.Column:
    """The day of the hour key; keys that do not start with a day share one partition."""
    day = F.substring("hour_key", 1, 10)
    return F.when(day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), day).otherwise("other")


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current table (empty before the first merge)."""
    return read_or_empty(spark, table_dir, f"{CURRENT_SCHEMA}, part string").select(
        *CURRENT_COLUMNS
    )


def merge_into_current(spark: SparkSession, export_rows: DataFrame, table_dir: str) -> None:
    """Merge a batch of export rows into the current table in place.

    Only the day partitions present in the batch are read, merged with the
    batch, and rewritten by dynamic partition overwrite. A large day is written
    by several tasks. The merged rows are
    checkpointed to the shared checkpoint folder first, which cuts their
    lineage from the table being overwritten.
    """
    checkpoint_root(spark)
    batch = (
        export_rows.where(F.col("site").isNotNull() & F.col("hour_key").isNotNull())
        .select(*CURRENT_COLUMNS)
        .withColumn("part", _part())
    )
    # One value per day at most; as literals they prune the partitions that are read.
    parts = [r.part for r in batch.select("part").distinct().collect()]
    existing = read_or_empty(spark, table_dir, f"{CURRENT_SCHEMA}, part string").where(
        F.col("part").isin(parts)
    )
    merged = current_site_hours(existing.unionByName(batch), extra=("part",))
    merged = merged.checkpoint(eager=True)
    (
        merged.hint("rebalance", F.col("part"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("part")
        .parquet(table_dir)
    )
