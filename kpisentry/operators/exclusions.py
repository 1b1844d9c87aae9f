"""Exclusions: remove findings that have a known, benign cause.

* keep_commissioned: the site must be in the register with a commissioning
  date on a band of the finding's technology (the register's dates are
  attached).
* exclude_deactivated: 2G findings of sites with any deactivated entity go.
* exclude_unsynced: findings of site-hours flagged out of sync go.

No join is forced: Spark broadcasts a lookup when its measured bytes allow it,
and otherwise shuffles both sides on the join keys and splits skewed ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpisentry.config import DEFAULT_CONFIG, SOAC_COLUMNS, AuditConfig
from kpisentry.functions import extract_site_id, present
from kpisentry.sources.lookups import deactivated_site_ids, load_site_register

COMMISSIONED_COLUMNS = (
    "check_name",
    "tech",
    "source_file",
    "line_no",
    "hour_key",
    "site",
    "thr",
    "payload",
    "avail",
    "site_id",
    *SOAC_COLUMNS,
)
FINAL_COLUMNS = (*COMMISSIONED_COLUMNS, "unsync_flag")


def _commissioned_flags(config: AuditConfig) -> dict[int, Column]:
    """Per technology: the register row has a present date on one of its bands."""
    return {
        t: reduce(lambda a, b: a | b, [present(F.col(b)) for b in bands])
        for t, bands in sorted(config.bands.items())
    }


def _commissioned_on(tech: Column, config: AuditConfig) -> Column:
    """True when the row's ``_on_<tech>`` register flag is set."""
    cases = None
    for t in sorted(config.bands):
        cases = (F.when if cases is None else cases.when)(tech == t, F.col(f"_on_{t}"))
    return cases.otherwise(F.lit(False))


def with_site_id(df: DataFrame) -> DataFrame:
    """Add the site ID found in the raw site name (kept if already present)."""
    if "site_id" in df.columns:
        return df
    return df.withColumn("site_id", extract_site_id("site"))


def _commissioned_register(site_register: DataFrame, config: AuditConfig) -> DataFrame:
    """Register rows commissioned on any technology: ``_reg_site_id``, the dates and a flag per technology.

    The band tests run once per register row, not once per joined pair."""
    flags = _commissioned_flags(config)
    reg = load_site_register(site_register).select(
        F.col("site_id").alias("_reg_site_id"),
        *SOAC_COLUMNS,
        *[flag.alias(f"_on_{t}") for t, flag in flags.items()],
    )
    return reg.where(reduce(lambda a, b: a | b, [F.col(f"_on_{t}") for t in flags]))


def commissioned_only(
    df: DataFrame,
    site_register: DataFrame,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The rows that :func:`attach_commissioned` would pair with any register
    row, each once and without register columns. Adds site_id."""
    reg = _commissioned_register(site_register, config).drop(*SOAC_COLUMNS)
    rows = with_site_id(df)
    same_site = rows["site_id"].eqNullSafe(reg["_reg_site_id"])
    return rows.join(reg, same_site & _commissioned_on(rows["tech"], config), "left_semi")


def attach_commissioned(
    df: DataFrame,
    site_register: DataFrame,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Pair rows (having tech and site) with every register row of the same
    site ID, null matching null, and keep the pairs commissioned for the
    row's technology. Unregistered sites vanish; repeated register IDs
    multiply rows. Adds site_id and the six register date columns."""
    reg = _commissioned_register(site_register, config)
    rows = with_site_id(df)
    joined = rows.join(reg, rows["site_id"].eqNullSafe(reg["_reg_site_id"]), "inner")
    return joined.where(_commissioned_on(F.col("tech"), config)).drop(
        "_reg_site_id", *[f"_on_{t}" for t in config.bands]
    )


def keep_commissioned(
    findings: DataFrame,
    site_register: DataFrame,
    config: AuditConfig = DEFAULT_CONFIG,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Findings of registered sites commissioned on a band of their technology."""
    kept = attach_commissioned(findings, site_register, config)
    return kept.select(*COMMISSIONED_COLUMNS, *extra)


def remove_deactivated(
    df: DataFrame,
    deactivated_entities: DataFrame,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Drop rows (with tech and site_id) of the configured technologies whose
    site has any listed entity. Listed entities never multiply rows, and
    names without a site ID are ignored."""
    listed = deactivated_site_ids(deactivated_entities).withColumnRenamed(
        "site_id", "_listed_site_id"
    )
    cond = (df["site_id"] == listed["_listed_site_id"]) & F.col("tech").isin(
        *config.deactivation_techs
    )
    return df.join(listed, cond, "left_anti")


def exclude_deactivated(
    commissioned: DataFrame,
    deactivated_entities: DataFrame,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Commissioned findings without those of deactivated 2G sites."""
    return remove_deactivated(commissioned, deactivated_entities, config)


def exclude_unsynced(findings: DataFrame, unsync_flags: DataFrame) -> DataFrame:
    """Left join findings to the unpivoted unsync flags on (site ID, hour),
    the site ID null-safe; drop matches whose flag is exactly 1.

    A finding without a match stays once with a null flag; one with matches
    stays once per match whose flag is not 1, carrying that flag.
    """
    flags = unsync_flags.select(
        F.col("site_id").alias("_u_site_id"),
        F.col("hour_key").alias("_u_hour_key"),
        "unsync_flag",
    )
    cond = findings["site_id"].eqNullSafe(flags["_u_site_id"]) & (
        findings["hour_key"] == flags["_u_hour_key"]
    )
    joined = findings.join(flags, cond, "left")
    return joined.where(~F.coalesce(F.col("unsync_flag") == 1, F.lit(False))).drop(
        "_u_site_id", "_u_hour_key"
    )


def deactivation_audit(
    commissioned: DataFrame,
    deactivated_entities: DataFrame,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The (finding, deactivated entity) pairs the deactivation exclusion
    removes, for review. Findings with a null site ID never pair."""
    from kpisentry.sources.lookups import load_deactivated_list

    entities = (
        load_deactivated_list(deactivated_entities)
        .where(F.col("site_id").isNotNull())
        .withColumnRenamed("site_id", "_e_site_id")
    )
    rows = commissioned.where(F.col("tech").isin(*config.deactivation_techs))
    joined = rows.join(entities, rows["site_id"] == entities["_e_site_id"], "inner")
    return joined.select(
        "check_name",
        "source_file",
        "line_no",
        "hour_key",
        "site",
        "site_id",
        "entity_id",
        "entity_name",
    )
