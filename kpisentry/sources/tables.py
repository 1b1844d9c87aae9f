"""Access to the landing tables by name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = (
    "kpi_hourly",
    "site_register",
    "deactivated_entities",
    "unsync_matrix",
    "vendor_counters",
    "kpi_catalogue",
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landing table (Parquet) from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))
