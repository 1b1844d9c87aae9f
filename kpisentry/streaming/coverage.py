"""Per-hour reporting-site counts over the export stream, with lateness.

A row counts for its hour only when it has a well-formed hour key and lands no
later than the hour's end plus the allowed lateness. Rows arrive in order of
``received_at``, so an hour is finished once a later arrival than its deadline has
been seen: its count is written once and its state released.

State is the table of distinct (hour, raw site name) pairs of unfinished hours, a few
hours' worth whatever the length of the stream. Each micro-batch is reduced by Spark
to its distinct pairs, merged with the state of the batch before and written as the
state of its own number, so a replayed batch starts from the same state and ends
with the same results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kpisentry.functions import hour_key_is_valid, hour_start
from kpisentry.sources.exports import drop_malformed_rows
from kpisentry.streaming.landing import delete_folder, read_or_empty

PAIRS_SCHEMA = "hour_key string, site string, deadline timestamp"
COUNTS_SCHEMA = "hour_key string, n_sites bigint"
PROGRESS_SCHEMA = "latest_arrival bigint"  # microseconds since 1970


def counted_rows(rows: DataFrame, lateness_hours: float) -> DataFrame:
    """Export rows that count for coverage: well-formed hour key, not later
    than hour start + 1 hour + lateness."""
    rows = drop_malformed_rows(rows).where(hour_key_is_valid("hour_key"))
    deadline = hour_start("hour_key") + F.make_dt_interval(
        secs=F.lit(3600.0 * (1.0 + lateness_hours))
    )
    return rows.where(F.col("received_at") <= deadline).select(
        "hour_key", "site", "received_at", deadline.alias("deadline")
    )


def _count_sites(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("hour_key").agg(F.count("site").alias("n_sites"))


class CoverageBatches:
    """Handles the micro-batches of one run of the stream."""

    def __init__(self, out_dir: str, lateness_hours: float):
        self.out_dir, self.lateness_hours = out_dir, lateness_hours
        self.written: list[str] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = read_or_empty(spark, f"{self.out_dir}/progress/batch_id={batch_id - 1}", PROGRESS_SCHEMA).first()
        seen = before.latest_arrival if before else None
        arrived = F.unix_micros(F.max("received_at"))
        latest = batch.agg(F.greatest(arrived, F.lit(seen).cast("long")).alias("latest_arrival"))
        progress = f"{self.out_dir}/progress/batch_id={batch_id}"
        latest.write.mode("overwrite").parquet(progress)
        now = spark.read.schema(PROGRESS_SCHEMA).parquet(progress).first().latest_arrival

        pairs = counted_rows(batch, self.lateness_hours).select("hour_key", "site", "deadline").distinct()
        if seen is not None:
            pairs = pairs.where(F.unix_micros("deadline") >= seen)  # hours finished earlier stay as they are
        state = read_or_empty(spark, f"{self.out_dir}/open/batch_id={batch_id - 1}", PAIRS_SCHEMA)
        merged = state.unionByName(pairs).distinct().withColumn("finished", F.coalesce(F.unix_micros("deadline") < F.lit(now), F.lit(False)))
        split = f"{self.out_dir}/merged/batch_id={batch_id}"
        merged.write.mode("overwrite").parquet(split)
        merged = spark.read.schema(merged.schema).parquet(split)
        merged.where("not finished").drop("finished").write.mode("overwrite").parquet(f"{self.out_dir}/open/batch_id={batch_id}")
        _count_sites(merged.where("finished")).write.mode("overwrite").parquet(f"{self.out_dir}/finished/batch_id={batch_id}")
        delete_folder(spark, split)
        # The batch before is committed by now, so nothing reads the state it started from again.
        self.written.append(f"{self.out_dir}/open/batch_id={batch_id}")
        for old in self.written[:-2]:
            delete_folder(spark, old)
        self.written = self.written[-2:]


def start_coverage_stream(
    stream: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    lateness_hours: float = 6.0,
) -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(CoverageBatches(out_dir, lateness_hours))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def open_pairs(spark: SparkSession, out_dir: str) -> DataFrame:
    """The state after the latest batch: (hour, site) pairs of hours that are not finished."""
    states = read_or_empty(spark, f"{out_dir}/open", f"{PAIRS_SCHEMA}, batch_id bigint")
    progress = read_or_empty(spark, f"{out_dir}/progress", f"{PROGRESS_SCHEMA}, batch_id bigint")
    latest = progress.agg(F.max("batch_id")).first()[0]
    return states.where(F.col("batch_id") == F.lit(latest)).drop("batch_id")


def current_coverage(spark: SparkSession, out_dir: str, threshold: int = 10_900) -> DataFrame:
    """Per hour with a counted row: distinct non-null raw site names, whether
    the hour is thin, and whether its count is final."""
    finished = read_or_empty(spark, f"{out_dir}/finished", COUNTS_SCHEMA).select("hour_key", "n_sites", F.lit(True).alias("final"))
    running = _count_sites(open_pairs(spark, out_dir)).withColumn("final", F.lit(False))
    return finished.unionByName(running).select("hour_key", "n_sites", (F.col("n_sites") <= threshold).alias("thin"), "final")
