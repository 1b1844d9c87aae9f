"""Intermediate tables of one run, below the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpisentry.session import work_dir


class Scratch:
    """Writes tables to a folder of its own and reads them back, which cuts their lineage.

    Every executor can read them, so losing one costs no recomputation.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root, self.count = spark, work_dir(spark, name), 0

    def saved(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.root}/{self.count}"
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        table.scratch_path = path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that this object has written and nothing reads any more."""
        jvm = self.spark.sparkContext._jvm
        for table in tables:
            path = jvm.org.apache.hadoop.fs.Path(table.scratch_path)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
