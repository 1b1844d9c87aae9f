"""The KPI export table: malformed-row filter, typed projection, cell profiles.

The landing table holds one row per data line of an export file, every KPI
as raw text. These operators keep the raw text (missing and junk values must
stay distinguishable) and add parsed numbers beside it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kpisentry.config import DEFAULT_CONFIG, KPI_COLUMNS, MALFORMED_MARK, AuditConfig
from kpisentry.functions import extract_site_id, hour_start, is_missing, parse_number


def is_malformed(df_col: str = "thr_4g"):
    """True when the raw cell contains the malformed '-,' sequence (null is not)."""
    return F.coalesce(F.col(df_col).contains(MALFORMED_MARK), F.lit(False))


def drop_malformed_rows(kpi_hourly: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Drop whole export rows whose raw 4G throughput holds '-,'.

    Only that one column is inspected; rows with a null value stay, and
    repeated rows are kept as often as they occur.
    """
    return kpi_hourly.where(~is_malformed(config.malformed_column))


def read_kpi_exports(kpi_hourly: DataFrame, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """The typed export table: identity columns, site ID, raw KPI text and,
    for every KPI, its parsed number ``n_<column>``."""
    rows = drop_malformed_rows(kpi_hourly, config)
    return rows.select(
        "source_file",
        "line_no",
        "hour_key",
        "site",
        extract_site_id("site").alias("site_id"),
        "cell",
        "region",
        "received_at",
        *KPI_COLUMNS,
        *[parse_number(c).alias(f"n_{c}") for c in KPI_COLUMNS],
    )


def write_kpi_exports(
    spark: SparkSession,
    kpi_hourly: DataFrame,
    path: str,
    config: AuditConfig = DEFAULT_CONFIG,
) -> dict[str, int]:
    """Write the typed export table as Parquet (``rows``) and beside it how many
    rows were read and dropped as malformed (``report``), counted in the same
    pass. A rerun replaces the previous output."""
    seen = Observation("typed exports")
    counts = F.count_if(is_malformed(config.malformed_column)).alias("malformed_dropped"), F.count("*").alias("rows_read")
    read_kpi_exports(kpi_hourly.observe(seen, *counts), config).write.mode("overwrite").parquet(f"{path}/rows")
    spark.createDataFrame([seen.get], "malformed_dropped long, rows_read long").write.mode("overwrite").parquet(f"{path}/report")
    return seen.get


# Why a line cannot be judged by the audit, in the order in which reasons are listed.
QUARANTINE_REASONS = ("malformed_4g", "bad_hour", "no_site_id", "junk_kpi")


def quarantine_reasons() -> Column:
    """All reasons that apply to an export line, as an array; empty for a clean line."""
    junk = [~is_missing(c) & parse_number(c).isNull() for c in KPI_COLUMNS]
    applies = {
        "malformed_4g": is_malformed(),
        "bad_hour": hour_start("hour_key").isNull(),
        "no_site_id": extract_site_id("site").isNull(),
        "junk_kpi": reduce(Column.__or__, junk),
    }
    return F.array_compact(F.array(*[F.when(applies[name], F.lit(name)) for name in QUARANTINE_REASONS]))


def write_quarantine(kpi_hourly: DataFrame, path: str) -> dict[str, int]:
    """Split landed lines into ``clean=true`` and ``clean=false`` below ``path`` in one pass.

    Lines loaded twice count once. All columns stay, with the ``reasons`` beside
    them. Returns the number of ``clean`` and ``quarantined`` lines.
    """
    seen = Observation("quarantine")
    lines = kpi_hourly.dropDuplicates(["source_file", "line_no"]).withColumn("reasons", quarantine_reasons())
    clean = F.size("reasons") == 0
    lines = lines.observe(seen, F.count_if(clean).alias("clean"), F.count_if(~clean).alias("quarantined"))
    lines.withColumn("clean", clean).write.mode("overwrite").partitionBy("clean").parquet(path)
    return seen.get


def parsed_cells(kpi_hourly: DataFrame) -> DataFrame:
    """Every raw KPI cell parsed as a number (null when not a number)."""
    return kpi_hourly.select(
        "source_file", "line_no", *[parse_number(c).alias(c) for c in KPI_COLUMNS]
    )


def missing_cells(kpi_hourly: DataFrame) -> DataFrame:
    """Every raw KPI cell marked missing or not, on the raw text."""
    return kpi_hourly.select(
        "source_file", "line_no", *[is_missing(c).alias(f"m_{c}") for c in KPI_COLUMNS]
    )
