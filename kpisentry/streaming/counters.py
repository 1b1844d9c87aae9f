"""Running counts of all-down hours per technology and raw site name, and
one alert per export file that lands late."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kpisentry.config import DEFAULT_CATALOGUE
from kpisentry.functions import file_hour_label
from kpisentry.operators.checks import check_conditions
from kpisentry.operators.reshape import Catalogue, kpis_by_technology
from kpisentry.session import checkpoint_root
from kpisentry.sources.exports import drop_malformed_rows
from kpisentry.streaming.landing import latest_per_key, read_batches, read_or_empty, write_batch

DOWN_COUNTS_OUTPUT = "tech int, site string, n_hours long"


def down_site_counts(stream: DataFrame, catalogue: Catalogue = DEFAULT_CATALOGUE) -> DataFrame:
    """Streaming aggregation: all-down rows per (tech, raw site), repeated
    rows each counted. State holds one counter per site and technology."""
    long = kpis_by_technology(
        drop_malformed_rows(stream), catalogue, keep=("hour_key", "site"), parsed=True
    )
    down = long.where(
        check_conditions(parsed=("n_thr", "n_payload", "n_avail"))["all_down"]
        & F.col("site").isNotNull()
        & F.col("hour_key").isNotNull()
    )
    return down.groupBy("tech", "site").agg(F.count(F.lit(1)).alias("n_hours"))


def start_down_counts_stream(
    stream: DataFrame, out_dir: str, checkpoint_dir: str, catalogue: Catalogue = DEFAULT_CATALOGUE
) -> StreamingQuery:
    """Write the counts a batch changed; the checkpointed state store makes a
    restart continue from the last committed batch."""
    return (
        down_site_counts(stream, catalogue)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, batch_id, out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def current_down_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_per_key(read_batches(spark, out_dir, DOWN_COUNTS_OUTPUT), ["tech", "site"])


LATE_FILE_OUTPUT = (
    "source_file string, region string, file_hour string, received_at timestamp, hours_late double"
)
FILES_SCHEMA = "source_file string, batch_id bigint"


def late_files_batch(batch: DataFrame, batch_id: int, out_dir: str, limit_hours: float) -> None:
    """Record the files first seen in this batch and alert the late ones.

    Each file is reduced by Spark to its first arrival and region (combined
    on the map side, so a large file costs one record per task). Files
    already recorded by earlier batches are dropped, so a reloaded file
    never alerts twice; a replayed batch overwrites its own partitions.
    Since the stream is read in arrival order, a file's first batch holds
    its earliest arrival.
    """
    spark = batch.sparkSession
    checkpoint_root(spark)
    files_dir = os.path.join(out_dir, "files")
    label = file_hour_label("source_file")
    firsts = batch.groupBy("source_file").agg(
        F.min("received_at").alias("received_at"),
        F.min("region").alias("region"),
    )
    seen = read_or_empty(spark, files_dir, FILES_SCHEMA).where(F.col("batch_id") < batch_id)
    new = firsts.join(seen, "source_file", "left_anti").checkpoint(eager=True)
    new.select("source_file").write.mode("overwrite").parquet(
        os.path.join(files_dir, f"batch_id={batch_id}")
    )
    # File hours are UTC, whatever the session's time zone.
    file_start = F.try_to_timestamp(F.concat(label, F.lit("Z")), F.lit("yyyyMMddHHX"))
    hours_late = (
        F.unix_micros("received_at") - F.unix_micros(file_start + F.expr("INTERVAL 1 HOUR"))
    ) / 3.6e9
    alerts = new.select(
        "source_file",
        "region",
        label.alias("file_hour"),
        "received_at",
        hours_late.alias("hours_late"),
    ).where(F.col("hours_late") > limit_hours)
    alerts.write.mode("overwrite").parquet(os.path.join(out_dir, "alerts", f"batch_id={batch_id}"))


def start_late_file_stream(
    stream: DataFrame, out_dir: str, checkpoint_dir: str, limit_hours: float = 6.0
) -> StreamingQuery:
    """One alert per export file whose first row lands more than
    ``limit_hours`` after its hour ended (the hour comes from the file
    name); alerts are written exactly once, even across restarts."""
    return (
        stream.select("source_file", "region", "received_at")
        .writeStream.foreachBatch(
            lambda df, batch_id: late_files_batch(df, batch_id, out_dir, limit_hours)
        )
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def current_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_or_empty(
        spark, os.path.join(out_dir, "alerts"), f"{LATE_FILE_OUTPUT}, batch_id bigint"
    ).drop("batch_id")
