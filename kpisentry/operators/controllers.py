"""Outages by controller: sites that were down together and hang on the same controller."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpisentry.config import CONTROLLER_PATTERN, DEFAULT_CONFIG, AuditConfig
from kpisentry.functions import extract_site_id
from kpisentry.operators.exclusions import commissioned_only


def site_controllers(exports: DataFrame) -> DataFrame:
    """Distinct (site_id, controller) pairs that any site name holds. A site may belong to several controllers."""
    names = exports.select("site").distinct()
    pairs = names.select(
        extract_site_id("site").alias("site_id"), F.regexp_substr("site", F.lit(CONTROLLER_PATTERN)).alias("controller")
    )
    return pairs.dropna().distinct()


def controller_outages(
    exports: DataFrame,
    findings: DataFrame,
    site_register: DataFrame,
    least_sites: int = 2,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Hours in which at least ``least_sites`` sites of a controller were down on a technology.

    ``findings`` are final findings; a site is down in an hour with an all-down
    one. ``n_sites`` counts the controller's sites that reported in that hour and
    are commissioned for the technology. Sites whose names hold no controller and
    rows without an hour are left out.
    """
    controllers = site_controllers(exports)
    down = findings.where("check_name = 'all_down' and hour_key is not null").select("site_id", "tech", "hour_key").distinct()
    outages = down.join(controllers, "site_id").groupBy("controller", "tech", "hour_key").agg(F.count("*").alias("n_down"))
    outages = outages.where(F.col("n_down") >= least_sites)
    # Only hours with an outage are looked up among all reported site-hours.
    reported = exports.select(extract_site_id("site").alias("site_id"), "hour_key").dropna().distinct()
    present = reported.join(controllers, "site_id").join(outages, ["controller", "hour_key"])
    sites = commissioned_only(present, site_register, config).groupBy("controller", "tech", "hour_key", "n_down")
    return sites.agg(F.count("*").alias("n_sites")).select(
        "controller", "tech", "hour_key", "n_down", "n_sites", (F.col("n_down") / F.col("n_sites")).alias("share_down")
    )
