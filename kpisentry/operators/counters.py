"""Attach vendor throughput counters to throughput findings, for diagnosis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpisentry.sources.vendor import vendor_counter_columns

FINDING_PART = (
    "tech",
    "source_file",
    "line_no",
    "hour_key",
    "site",
    "site_id",
    "thr",
    "payload",
    "avail",
    "unsync_flag",
)


def attach_counters(
    final_findings: DataFrame,
    counters: DataFrame,
    tech: int,
    counter_tech: str,
    keep_node_id: bool = False,
) -> DataFrame:
    """Left join the final throughput findings of one technology to that
    technology's merged vendor counters on (five-character site ID, hour).

    Null keys never match. A finding pairs with every node of its site and
    hour; one without a match stays once with null counters. Counters are
    joined by shuffle on (site_id, hour_key): they grow with the history, so
    the adaptive planner decides at run time whether a side is small enough
    to broadcast.
    """
    findings = final_findings.where(
        (F.col("tech") == tech) & (F.col("check_name") == "throughput")
    ).select(*FINDING_PART)
    side_cols = ["node", *(["node_id"] if keep_node_id else []), *vendor_counter_columns()]
    side = counters.where(F.col("tech") == counter_tech).select(
        F.col("site_id").alias("_c_site_id"), F.col("hour_key").alias("_c_hour_key"), *side_cols
    )
    cond = (findings["site_id"] == side["_c_site_id"]) & (
        findings["hour_key"] == side["_c_hour_key"]
    )
    return findings.join(side, cond, "left").select(*FINDING_PART, *side_cols)


def attach_counters_2g(final_findings: DataFrame, counters: DataFrame) -> DataFrame:
    """2G throughput findings with every matching 2G node's counters."""
    return attach_counters(final_findings, counters, 2, "2G")


def attach_counters_4g(final_findings: DataFrame, counters: DataFrame) -> DataFrame:
    """4G throughput findings with matching 4G node counters and node IDs.

    Matching uses the five-character site ID, not the six-character node ID,
    so every sector node of the site pairs with the finding."""
    return attach_counters(final_findings, counters, 4, "4G", keep_node_id=True)


def _counter_kbps(prefix: str):
    """Throughput a vendor's counters imply, in kbit/s (null without both)."""
    volume = F.col(f"{prefix}_dl_volume_kbyte")
    active = F.col(f"{prefix}_dl_active_ms")
    return F.when(active > 0, volume * 8 / (active / 1000))


def counter_throughput_consistency(
    final_findings: DataFrame, counters: DataFrame, vendors: tuple[str, ...] = ("va", "vb", "vc")
) -> DataFrame:
    """For final throughput findings of 2G and 4G (traffic but no throughput
    reported), whether the vendor counters of the same site and hour show
    traffic: 'counters_show_traffic' (the export's throughput is wrong),
    'counters_idle' (nodes report but carry nothing) or 'no_counters'.

    Counters are first reduced to one row per (technology, site ID, hour),
    so the join is many-to-one and repeated findings count each time.
    """
    per_site_hour = counters.groupBy("tech", "site_id", "hour_key").agg(
        F.count(F.lit(1)).alias("n_nodes"),
        F.max(F.greatest(*[_counter_kbps(v) for v in vendors])).alias("counter_kbps"),
    )
    side = per_site_hour.select(
        F.when(F.col("tech") == "2G", 2).when(F.col("tech") == "4G", 4).alias("_c_tech"),
        F.col("site_id").alias("_c_site_id"),
        F.col("hour_key").alias("_c_hour_key"),
        "n_nodes",
        "counter_kbps",
    )
    findings = final_findings.where(
        F.col("tech").isin(2, 4) & (F.col("check_name") == "throughput")
    )
    cond = (
        (findings["tech"] == side["_c_tech"])
        & (findings["site_id"] == side["_c_site_id"])
        & (findings["hour_key"] == side["_c_hour_key"])
    )
    joined = findings.join(side, cond, "left")
    verdict = (
        F.when(F.col("n_nodes").isNull(), "no_counters")
        .when(F.coalesce(F.col("counter_kbps") > 0, F.lit(False)), "counters_show_traffic")
        .otherwise("counters_idle")
    )
    return joined.groupBy("tech", verdict.alias("verdict")).agg(
        F.count(F.lit(1)).alias("n_findings"),
        F.count_distinct("site_id").alias("n_sites"),
        F.max("counter_kbps").alias("max_counter_kbps"),
    )
