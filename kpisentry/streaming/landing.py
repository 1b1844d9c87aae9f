"""The export landing folder as a stream, and per-batch output helpers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from kpisentry.config import KPI_COLUMNS

# Schema of the landing table of export lines (every KPI as raw text).
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("hour_key", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("cell", T.StringType()),
        T.StructField("region", T.StringType()),
        *[T.StructField(c, T.StringType()) for c in KPI_COLUMNS],
        T.StructField("received_at", T.TimestampType()),
    ]
)


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in ``landing_dir`` (names matching
    ``file_glob``), oldest first. Each file is read once; the stream's
    checkpoint remembers which."""
    reader = (
        spark.readStream.schema(LANDING_SCHEMA)
        .option("pathGlobFilter", file_glob)
        .option("latestFirst", "false")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def write_batch(df: DataFrame, batch_id: int, table_dir: str) -> None:
    """Write one micro-batch's output as its own partition ``batch_id=N``.

    Replaying a batch after a failure overwrites that same partition, so a
    restart never repeats rows: exactly-once output on top of the stream's
    checkpointed offsets.
    """
    df.write.mode("overwrite").parquet(os.path.join(table_dir, f"batch_id={batch_id}"))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table with a fixed schema; a table not written yet
    reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
            raise
        return spark.createDataFrame([], schema)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written in this run and nothing reads any more."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def read_batches(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """All batch partitions written by :func:`write_batch` (empty if none)."""
    return read_or_empty(spark, table_dir, f"{schema}, batch_id bigint")


def latest_per_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    """For tables whose batches emit updated rows, the row of each key from
    the latest batch."""
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return (
        batches.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn", "batch_id")
    )
