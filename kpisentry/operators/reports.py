"""Reports over final findings, and cheap approximate summaries of the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpisentry.config import CHECK_NAMES, DEFAULT_CATALOGUE
from kpisentry.functions import hour_key_is_valid, hour_start, parse_number
from kpisentry.operators.reshape import Catalogue, kpis_by_technology

TECHS = (2, 3, 4)


def findings_by_region(final_with_region: DataFrame) -> DataFrame:
    """Final findings per export region, technology and check, with the
    number of distinct site IDs (a null ID counts as one value)."""
    return final_with_region.groupBy("region", "tech", "check_name").agg(
        F.count(F.lit(1)).alias("n_findings"),
        (
            F.count_distinct("site_id")
            + F.max(F.col("site_id").isNull().cast("long"))
        ).alias("n_sites"),
    )


def worst_sites_top_k(final: DataFrame, k: int = 20) -> DataFrame:
    """Per technology, the k site IDs with most final findings (all checks),
    ties broken by site ID. Spark limits each window partition to k rows
    before the shuffle (window group limit), so only k rows per task and
    technology move."""
    counts = (
        final.where(F.col("site_id").isNotNull())
        .groupBy("tech", "site_id")
        .agg(F.count(F.lit(1)).alias("n_findings"))
    )
    w = Window.partitionBy("tech").orderBy(F.desc("n_findings"), F.asc("site_id"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("tech", "rank", "site_id", "n_findings")


def _day(col: str = "hour_key"):
    return F.when(hour_key_is_valid(col), F.substring(col, 1, 10))


def findings_day_over_day(exports: DataFrame, final: DataFrame) -> DataFrame:
    """Final findings per technology, check and day (days of the exports,
    zeros included), with the previous calendar day's count and the change.
    The previous day is null when it is not among the export days."""
    days = exports.select(_day().alias("day")).where(F.col("day").isNotNull()).distinct()
    grid = days.select(
        "day",
        F.explode(F.array(*[F.lit(t) for t in TECHS])).alias("tech"),
    ).select("day", "tech", F.explode(F.array(*[F.lit(c) for c in CHECK_NAMES])).alias("check_name"))
    counts = (
        final.select("tech", "check_name", _day().alias("day"))
        .where(F.col("day").isNotNull())
        .groupBy("tech", "check_name", "day")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    cur = grid.join(counts, ["day", "tech", "check_name"], "left").select(
        F.col("tech").cast("int").alias("tech"),
        "check_name",
        "day",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_findings"),
    )
    prev = cur.select(
        "tech",
        "check_name",
        F.date_format(
            F.date_add(F.to_date(F.try_to_timestamp("day", F.lit("yyyy-MM-dd"))), 1), "yyyy-MM-dd"
        ).alias("day"),
        F.col("n_findings").alias("n_prev"),
    )
    out = cur.join(prev, ["tech", "check_name", "day"], "left")
    return out.select(
        "tech",
        "check_name",
        "day",
        "n_findings",
        "n_prev",
        (F.col("n_findings") - F.col("n_prev")).alias("delta"),
    )


def heavy_finding_sites(final: DataFrame, share: float = 0.01) -> DataFrame:
    """Site IDs holding at least ``share`` of all final findings (with a
    site ID), and their counts.

    Counts are exact: a per-site count combines on the map side into one
    record per site and task, which is as cheap as a frequency sketch and
    has no error. The total is a scalar subquery, not a join.
    """
    rows = final.where(F.col("site_id").isNotNull())
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("site_id").agg(F.count(F.lit(1)).alias("est_count"))
    return counts.where(F.col("est_count") >= F.lit(share) * total)


def approx_sites_per_hour(exports: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct raw site names per hour (HyperLogLog++, relative
    standard deviation ``rsd``); sketches merge on the map side, so the cost
    per hour does not grow with the number of rows."""
    return (
        exports.where(F.col("hour_key").isNotNull())
        .groupBy("hour_key")
        .agg(F.approx_count_distinct("site", rsd).alias("n_sites"))
    )


QUANTILES = (0.5, 0.9, 0.99)


def approx_kpi_quantiles(
    exports: DataFrame,
    catalogue: Catalogue = DEFAULT_CATALOGUE,
    quantiles: tuple[float, ...] = QUANTILES,
    accuracy: int = 100_000,
) -> DataFrame:
    """Approximate throughput quantiles (positive values) per technology,
    from mergeable quantile summaries (rank error about 1/accuracy)."""
    long = kpis_by_technology(exports, catalogue, keep=())
    values = long.select("tech", parse_number("thr").alias("v")).where(F.col("v") > 0)
    per_tech = values.groupBy("tech").agg(
        F.percentile_approx("v", list(quantiles), accuracy).alias("_qs")
    )
    return per_tech.select(
        "tech",
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(q) for q in quantiles]).alias("q"),
                F.col("_qs").alias("thr_kbps"),
            )
        ),
    )


def findings_hour_of_day_profile(final: DataFrame) -> DataFrame:
    """Final findings per technology, check and hour of day (well-formed hour
    keys), with distinct site IDs and the share of that technology and
    check's findings: busy-hour counter faults and night-time outages look
    different here."""
    rows = final.where(hour_key_is_valid("hour_key")).select(
        "tech", "check_name", "site_id", F.substring("hour_key", 12, 2).cast("int").alias("hour_of_day")
    )
    counts = rows.groupBy("tech", "check_name", "hour_of_day").agg(
        F.count(F.lit(1)).alias("n_findings"),
        F.count_distinct("site_id").alias("n_sites"),
    )
    w = Window.partitionBy("tech", "check_name")
    return counts.withColumn("share", F.col("n_findings") / F.sum("n_findings").over(w))


def site_findings_streaks(final: DataFrame) -> DataFrame:
    """Maximal runs of consecutive hours in which a site ID has at least one
    final finding (any check) on a technology, with the findings in the run.
    The partial-fault counterpart of outage episodes; a run is found as
    gaps-and-islands over hours already reduced to one row per site and
    hour."""
    per_hour = (
        final.where(F.col("site_id").isNotNull() & hour_key_is_valid("hour_key"))
        .groupBy("site_id", "tech", "hour_key")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("_hour_no", (F.unix_timestamp(hour_start("hour_key")) / 3600).cast("long")).where(F.col("_hour_no").isNotNull())
    )
    w = Window.partitionBy("site_id", "tech").orderBy("_hour_no")
    islands = per_hour.withColumn("_island", F.col("_hour_no") - F.row_number().over(w))
    return islands.groupBy("site_id", "tech", "_island").agg(
        F.min("hour_key").alias("start_hour"),
        F.max("hour_key").alias("end_hour"),
        F.count(F.lit(1)).alias("n_hours"),
        F.sum("n").alias("n_findings"),
    ).drop("_island")
