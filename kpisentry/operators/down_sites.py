"""Down-site summary: all-down hours per site and technology."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpisentry.config import DEFAULT_CONFIG, SOAC_COLUMNS, AuditConfig
from kpisentry.operators.exclusions import attach_commissioned, remove_deactivated
from kpisentry.session import checkpoint_root

DOWN_SITE_COLUMNS = ("tech", "site", "site_id", "n_hours", *SOAC_COLUMNS)


def count_down_hours(findings: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """All-down findings with a site and hour, counted per tech and raw site
    name (repeated rows each count). This runs before any exclusion."""
    return (
        findings.where(
            (F.col("check_name") == "all_down")
            & F.col("site").isNotNull()
            & F.col("hour_key").isNotNull()
        )
        .groupBy(*by, "tech", "site")
        .agg(F.count(F.lit(1)).alias("n_hours"))
    )


def summarize_down_sites(
    findings: DataFrame,
    site_register: DataFrame,
    deactivated_entities: DataFrame,
    config: AuditConfig = DEFAULT_CONFIG,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Down-hour counts per site, kept for registered, commissioned and (for
    2G) not deactivated sites. The unsync list is not applied, so a count may
    exceed the site's final all-down findings.

    Aggregating first means the lookups join one row per site, not one per
    down hour.
    """
    counts = count_down_hours(findings, by)
    kept = attach_commissioned(counts, site_register, config)
    kept = remove_deactivated(kept, deactivated_entities, config)
    return kept.select(*by, *DOWN_SITE_COLUMNS)


def order_down_sites(down_sites: DataFrame) -> DataFrame:
    """Rank down sites within each technology, worst first: n_hours
    descending, then site, then site_id (nulls last). Ties share a rank.

    No task sees a whole technology: the sites are sorted into ranges, counted
    within each range, and raised by the number of sites in earlier ranges.
    """
    order = [F.asc("tech"), F.desc("n_hours"), F.asc("site"), F.asc_nulls_last("site_id")]
    # Rows that tie become one, so no tie lies on both sides of a boundary.
    distinct = down_sites.groupBy("tech", "n_hours", "site", "site_id").agg(F.count(F.lit(1)).alias("rows"))
    checkpoint_root(down_sites.sparkSession)
    ranges = distinct.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).checkpoint()

    earlier = Window.partitionBy("tech").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("tech", "range").agg(F.sum("rows").alias("size"))
    offsets = sizes.select("tech", "range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    before = Window.partitionBy("tech", "range").orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranges.withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0))).join(offsets, ["tech", "range"])
    return ranked.select(
        "tech",
        (F.col("offset") + F.col("before") + 1).cast("int").alias("rank"),
        "site",
        "site_id",
        "n_hours",
        F.explode(F.sequence(F.lit(1), "rows")).alias("copy"),
    ).drop("copy")
