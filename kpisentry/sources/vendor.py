"""Vendor throughput counters: one node x hour table per technology.

Three vendor systems report the same kind of counters under their own node
names. The merge keeps every vendor's counters side by side, prefixed with
the vendor, so a finding can be diagnosed against all of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpisentry.config import VENDOR_NODE_HEADERS
from kpisentry.functions import extract_node_id, extract_site_id, parse_number
from kpisentry.sources.csv_exports import read_export_csv

VENDORS: tuple[str, ...] = ("VA", "VB", "VC")
COUNTERS: tuple[str, ...] = ("dl_volume_kbyte", "dl_active_ms", "sessions_avg")
KEYS: tuple[str, ...] = ("tech", "node", "hour_key")


def vendor_counter_columns(vendors: tuple[str, ...] = VENDORS) -> list[str]:
    return [f"{v.lower()}_{c}" for v in vendors for c in COUNTERS]


def _vendor_side(counters: DataFrame, vendor: str) -> DataFrame:
    prefix = vendor.lower()
    return counters.where(F.col("vendor") == vendor).select(
        *KEYS, *[parse_number(c).alias(f"{prefix}_{c}") for c in COUNTERS]
    )


def read_vendor_counters(
    vendor_counters: DataFrame, vendors: tuple[str, ...] = VENDORS
) -> DataFrame:
    """Full outer merge of the vendors, in order, on (tech, node, hour_key).

    Equal keys pair and repeated keys multiply; a key one vendor lacks gets
    nulls for that vendor's counters. Each row carries the five-character
    site ID and the six-character node ID found in the node name.
    """
    sides = [_vendor_side(vendor_counters, v) for v in vendors]
    merged = reduce(lambda a, b: a.join(b, list(KEYS), "full"), sides)
    return merged.select(
        *KEYS,
        extract_site_id("node").alias("site_id"),
        extract_node_id("node").alias("node_id"),
        *vendor_counter_columns(vendors),
    )


def node_ids(vendor_counters: DataFrame) -> DataFrame:
    """Site and node ID of every distinct node name."""
    return (
        vendor_counters.where(F.col("node").isNotNull())
        .select("node")
        .distinct()
        .select(
            "node",
            extract_site_id("node").alias("site_id"),
            extract_node_id("node").alias("node_id"),
        )
    )


def read_vendor_counter_files(
    spark: SparkSession, folder: str, node_headers: dict[str, tuple[str, str]] = VENDOR_NODE_HEADERS
) -> DataFrame:
    """Read a folder of vendor counter files into one typed table.

    A file's vendor and technology follow from the header of its node column.
    Counters that are no numbers are null; repeated lines stay. Files with none
    of the known node headers have no vendor, technology or node.
    """
    rows = read_export_csv(folder, spark, ("Time", *COUNTERS), {"vendor_node": tuple(node_headers)})
    kinds = F.create_map(*[F.lit(x) for h, (v, t) in node_headers.items() for x in (h, f"{v} {t}")])
    kind = F.split(kinds[F.col("vendor_node_header")], " ")
    return rows.select(
        kind[0].alias("vendor"),
        kind[1].alias("tech"),
        F.col("Time").alias("hour_key"),
        F.col("vendor_node").alias("node"),
        extract_site_id("vendor_node").alias("site_id"),
        extract_node_id("vendor_node").alias("node_id"),
        *[parse_number(c).alias(c) for c in COUNTERS],
    )


def load_vendor_counter_files(spark: SparkSession, folder: str, table_dir: str) -> DataFrame:
    """Write the counters of a folder of vendor files as a Parquet table, which is returned."""
    counters = read_vendor_counter_files(spark, folder)
    counters.write.mode("overwrite").partitionBy("tech", "vendor").parquet(table_dir)
    return spark.read.schema(counters.schema).parquet(table_dir).select(counters.columns)
