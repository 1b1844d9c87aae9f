"""The exclusion funnel: how many findings survive each stage.

Counted in one pass over the flagged findings. Instead of running the three
exclusions (whose joins multiply rows when lookup keys repeat), each lookup
is first reduced to one row per key holding the multiplicity it would
cause:

* register: per site ID, the number of rows commissioned on each technology;
* deactivated list: whether the site ID is listed;
* unsync flags: per (site ID, hour), the number of matches and of matches
  whose flag is not 1.

A finding then contributes ``pairs`` rows after the register join, ``pairs``
or 0 after the deactivation exclusion, and that times its kept unsync
matches (or 1 without a match) at the end. All joins are many-to-one and
every count is a sum, so the exports are scanned once and the lookups
never multiply the rows that move through the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpisentry.config import CHECK_NAMES, DEFAULT_CONFIG, AuditConfig
from kpisentry.functions import extract_site_id, present
from kpisentry.operators.checks import flag_findings
from kpisentry.plans.audit import TECHS, AuditTables, day_of
from kpisentry.sources.lookups import deactivated_site_ids, load_site_register

STAGES = ("flagged", "after_commissioned", "after_deactivated", "final")


# Grouping columns stage counts can be split by, derived from hour_key.
_BY = {"day": day_of}


def _register_pairs(t: AuditTables, config: AuditConfig) -> DataFrame:
    reg = load_site_register(t.site_register)
    on = {
        g: reduce(lambda a, b: a | b, [present(F.col(b)) for b in bands])
        for g, bands in sorted(config.bands.items())
    }
    return reg.groupBy(F.col("site_id").alias("_r_site_id")).agg(
        *[F.sum(cond.cast("long")).alias(f"_pairs_{g}") for g, cond in on.items()]
    )


def _unsync_matches(t: AuditTables) -> DataFrame:
    flag = F.col("unsync_flag")
    return t.unsync_flags.groupBy(
        F.col("site_id").alias("_u_site_id"), F.col("hour_key").alias("_u_hour_key")
    ).agg(
        F.count(F.lit(1)).alias("_n_match"),
        F.count_if(~F.coalesce(flag == 1, F.lit(False))).alias("_n_keep"),
    )


def stage_counts(
    t: AuditTables,
    config: AuditConfig = DEFAULT_CONFIG,
    exports: DataFrame | None = None,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Per ``by`` group, technology and check, the finding counts after each
    stage (c0 flagged, c1 commissioned, c2 not deactivated, c3 final) and,
    on all-down rows, the down-site summary stages (d0 sites flagged, d1
    after the register, d2 final). ``by`` columns are derived from the
    findings' hour_key (for example the day)."""
    rows_in = t.exports if exports is None else exports
    flagged = flag_findings(rows_in, t.catalogue).withColumn("site_id", extract_site_id("site"))
    for name in by:
        flagged = flagged.withColumn(name, _BY[name]())
    reg, unsync = _register_pairs(t, config), _unsync_matches(t)
    listed = deactivated_site_ids(t.deactivated_entities).select(F.col("site_id").alias("_l_site_id"))
    rows = (
        flagged.join(reg, flagged["site_id"].eqNullSafe(reg["_r_site_id"]), "left")
        .join(listed, flagged["site_id"] == listed["_l_site_id"], "left")
        .join(
            unsync,
            flagged["site_id"].eqNullSafe(unsync["_u_site_id"])
            & (flagged["hour_key"] == unsync["_u_hour_key"]),
            "left",
        )
    )
    pairs = reduce(
        lambda acc, g: acc.when(F.col("tech") == g, F.coalesce(F.col(f"_pairs_{g}"), F.lit(0))),
        sorted(config.bands)[1:],
        F.when(
            F.col("tech") == sorted(config.bands)[0],
            F.coalesce(F.col(f"_pairs_{sorted(config.bands)[0]}"), F.lit(0)),
        ),
    ).otherwise(F.lit(0))
    removed = F.col("tech").isin(*config.deactivation_techs) & F.col("_l_site_id").isNotNull()
    kept = F.when(removed, F.lit(0)).otherwise(pairs)
    factor = F.when(F.col("_n_match").isNull(), F.lit(1)).otherwise(F.col("_n_keep"))
    down_eligible = (
        (F.col("check_name") == "all_down") & F.col("site").isNotNull() & F.col("hour_key").isNotNull()
    )

    # Level 1: per tech, check and raw site name (one record per site and
    # task after map-side combining). Level 2 sums it per tech and check,
    # including the down-site stages, so the plan is one chain of
    # aggregations over one scan.
    per_site = rows.groupBy(*by, "tech", "check_name", "site").agg(
        F.max(down_eligible.cast("int")).alias("_down"),
        F.count(F.lit(1)).alias("n"),
        F.sum(pairs).alias("n_pairs"),
        F.sum(kept).alias("n_kept"),
        F.sum(kept * factor).alias("n_final"),
        F.first(pairs).alias("site_pairs"),
        F.first(kept).alias("site_kept"),
    )
    is_down = F.col("_down") == 1
    return per_site.groupBy(*by, "tech", "check_name").agg(
        F.sum("n").alias("c0"),
        F.sum("n_pairs").alias("c1"),
        F.sum("n_kept").alias("c2"),
        F.sum("n_final").alias("c3"),
        F.count_if(is_down).alias("d0"),
        F.sum(F.when(is_down, F.col("site_pairs"))).alias("d1"),
        F.sum(F.when(is_down, F.col("site_kept"))).alias("d2"),
    )


def exclusion_funnel(t: AuditTables, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per technology and check (and the down-site summary), the row count
    after each stage: flagged, commissioned, not deactivated, final. All 15
    rows exist, zeros included; repeated rows count each time."""
    level2 = stage_counts(t, config)
    check_row = F.struct(
        F.col("check_name").alias("name"), *[F.col(f"c{i}").alias(s) for i, s in enumerate(STAGES)]
    )
    down_row = F.when(
        F.col("check_name") == "all_down",
        F.struct(
            F.lit("down_sites").alias("name"),
            F.col("d0").alias(STAGES[0]),
            F.col("d1").alias(STAGES[1]),
            F.col("d2").alias(STAGES[2]),
            F.col("d2").alias(STAGES[3]),
        ),
    )
    counts = (
        level2.select("tech", F.explode(F.array(check_row, down_row)).alias("r"))
        .where(F.col("r").isNotNull())
        .select("tech", F.col("r.name").alias("check_name"), *[F.col(f"r.{s}").alias(s) for s in STAGES])
    )
    grid = t.kpi_hourly.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(g) for g in TECHS])).alias("tech"),
    ).select(
        "tech",
        F.explode(F.array(*[F.lit(c) for c in (*CHECK_NAMES, "down_sites")])).alias("check_name"),
    )
    return grid.join(counts, ["tech", "check_name"], "left").select(
        F.col("tech").cast("int").alias("tech"),
        "check_name",
        *[F.coalesce(F.col(s), F.lit(0)).cast("long").alias(s) for s in STAGES],
    )
