"""The KPI audit: coverage, four checks per technology, three exclusions,
the down-site summary and the 17-line count summary.

::

    exports ─┬─ hour counts ─────────────────────────────→ coverage gaps
             └─ long form → checks ─┬─ commissioned → deactivated → unsynced → findings
                                    └─ down-hour counts → commissioned → deactivated → down sites
    row total + the three results ───────────────────────→ summary

Technology and check are columns, not loops: one scan flags every row once,
and each exclusion is one join for all technologies and checks.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpisentry.config import CHECK_NAMES, DEFAULT_CONFIG, SOAC_COLUMNS, AuditConfig
from kpisentry.functions import hour_key_is_valid
from kpisentry.operators.checks import flag_findings
from kpisentry.operators.coverage import hour_site_counts, thin_hours
from kpisentry.operators.down_sites import summarize_down_sites
from kpisentry.operators.exclusions import (
    FINAL_COLUMNS,
    commissioned_only,
    exclude_deactivated,
    exclude_unsynced,
    keep_commissioned,
)
from kpisentry.operators.reshape import Catalogue, catalogue_from_table
from kpisentry.sources.exports import drop_malformed_rows
from kpisentry.sources.lookups import load_unsync_flags
from kpisentry.sources.tables import read_table

TECHS = (2, 3, 4)

FINDINGS_SCHEMA = (
    "check_name string, tech int, source_file string, line_no bigint, hour_key string, "
    "site string, thr string, payload string, avail string, site_id string, "
    + ", ".join(f"{c} string" for c in SOAC_COLUMNS)
    + ", unsync_flag double"
)
COVERAGE_SCHEMA = "hour_key string, n_sites bigint"
DOWN_SITES_SCHEMA = (
    "tech int, site string, site_id string, n_hours bigint, "
    + ", ".join(f"{c} string" for c in SOAC_COLUMNS)
)
SUMMARY_SCHEMA = "ord int, test string, result bigint"

OUTPUT_SCHEMAS = {
    "findings": FINDINGS_SCHEMA,
    "coverage_gaps": COVERAGE_SCHEMA,
    "down_sites": DOWN_SITES_SCHEMA,
    "summary": SUMMARY_SCHEMA,
}


@dataclass(frozen=True)
class AuditTables:
    """The tables one audit run reads. ``flags`` are unsync flags that are already one row per site and
    hour; they replace the matrix."""

    kpi_hourly: DataFrame
    site_register: DataFrame
    deactivated_entities: DataFrame
    unsync_matrix: DataFrame | None
    catalogue: Catalogue
    flags: DataFrame | None = None

    @property
    def exports(self) -> DataFrame:
        return drop_malformed_rows(self.kpi_hourly)

    @property
    def unsync_flags(self) -> DataFrame:
        return load_unsync_flags(self.unsync_matrix) if self.flags is None else self.flags

    def down_sites(
        self, flagged: DataFrame, config: AuditConfig = DEFAULT_CONFIG, by: tuple[str, ...] = ()
    ) -> DataFrame:
        """The down-site summary of flagged findings."""
        return summarize_down_sites(flagged, self.site_register, self.deactivated_entities, config, by)


def load_audit_tables(spark: SparkSession, tables_dir: str) -> AuditTables:
    return AuditTables(
        kpi_hourly=read_table(spark, tables_dir, "kpi_hourly"),
        site_register=read_table(spark, tables_dir, "site_register"),
        deactivated_entities=read_table(spark, tables_dir, "deactivated_entities"),
        unsync_matrix=read_table(spark, tables_dir, "unsync_matrix"),
        catalogue=catalogue_from_table(read_table(spark, tables_dir, "kpi_catalogue")),
    )


def final_findings_from(
    t: AuditTables,
    flagged: DataFrame,
    config: AuditConfig = DEFAULT_CONFIG,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Flagged findings through the three exclusions."""
    kept = keep_commissioned(flagged, t.site_register, config, extra)
    kept = exclude_deactivated(kept, t.deactivated_entities, config)
    final = exclude_unsynced(kept, t.unsync_flags)
    return final.select(*FINAL_COLUMNS, *extra)


def final_findings(
    t: AuditTables,
    exports: DataFrame | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """The final findings of every check and technology; ``extra`` export
    columns (such as region) ride along."""
    rows = t.exports if exports is None else exports
    return final_findings_from(t, flag_findings(rows, t.catalogue, extra), config, extra)


def summary_labels() -> list[tuple[int, str, str]]:
    """(ord, test, count key) of the 17 summary lines, in report order."""
    out = [(1, "Total Rows", "total"), (2, "Rows with count issue", "coverage")]
    words = {
        "throughput": "Rows with {g}g throughput issue",
        "payload": "Rows with {g}g payload issue",
        "availability": "Rows with {g}g availability issue",
        "all_down": "Rows with all {g}g KPIs issue",
    }
    for g in TECHS:
        for check in CHECK_NAMES:
            out.append((len(out) + 1, words[check].format(g=g), f"check:{g}:{check}"))
        out.append((len(out) + 1, f"Sites with all {g}g KPIs issue", f"down:{g}"))
    return out


def _label_rows(base: DataFrame) -> DataFrame:
    """Each row of ``base`` repeated once per summary label (an explode, not
    a join)."""
    labels = F.array(
        *[
            F.struct(F.lit(o).alias("ord"), F.lit(t).alias("test"), F.lit(k).alias("key"))
            for o, t, k in summary_labels()
        ]
    )
    return base.select("*", F.inline(labels))


def _summary_from(grid_base: DataFrame, hour_counts: DataFrame, counts: DataFrame, threshold: int, by: tuple[str, ...]) -> DataFrame:
    """Join count rows (``by``, key, n) onto the 17-label grid; the row total
    and thin-hour count come from the hour counts."""
    total = hour_counts.groupBy(*by).agg(F.sum("n_rows").alias("n")).withColumn(
        "key", F.lit("total")
    )
    coverage = (
        thin_hours(hour_counts, threshold)
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("key", F.lit("coverage"))
    )
    all_counts = total.unionByName(coverage).unionByName(counts.select(*by, "n", "key"))
    grid = _label_rows(grid_base)
    joined = grid.join(all_counts, [*by, "key"], "left")
    return joined.select(
        *by,
        F.col("ord").cast("int").alias("ord"),
        "test",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("result"),
    )


def _check_key() -> F.Column:
    return F.concat_ws(":", F.lit("check"), F.col("tech").cast("string"), "check_name")


def _down_key() -> F.Column:
    return F.concat_ws(":", F.lit("down"), F.col("tech").cast("string"))


def summarize_counts(
    grid_base: DataFrame,
    hour_counts: DataFrame,
    findings: DataFrame,
    down_sites: DataFrame,
    threshold: int,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """The 17 summary lines per ``by`` group from final findings and
    down-site rows, zeros included.

    grid_base holds one row per group (no columns when ``by`` is empty);
    every count is a small aggregate joined onto the label grid.
    """
    checks = findings.groupBy(*by, "tech", "check_name").agg(F.count(F.lit(1)).alias("n"))
    downs = down_sites.groupBy(*by, "tech").agg(F.count(F.lit(1)).alias("n"))
    counts = checks.select(*by, "n", _check_key().alias("key")).unionByName(
        downs.select(*by, "n", _down_key().alias("key"))
    )
    return _summary_from(grid_base, hour_counts, counts, threshold, by)


def summary_from_stages(
    grid_base: DataFrame,
    hour_counts: DataFrame,
    stages: DataFrame,
    threshold: int,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """The 17 summary lines per ``by`` group from stage counts (final
    findings c3, final down sites d2), without building finding rows."""
    counts = stages.select(
        *by,
        "tech",
        "check_name",
        F.explode(
            F.array(
                F.struct(F.col("c3").alias("n"), _check_key().alias("key")),
                F.when(
                    F.col("check_name") == "all_down",
                    F.struct(F.col("d2").alias("n"), _down_key().alias("key")),
                ),
            )
        ).alias("r"),
    ).where(F.col("r").isNotNull())
    return _summary_from(
        grid_base, hour_counts, counts.select(*by, "r.n", "r.key"), threshold, by
    )


def audit_results(
    t: AuditTables, config: AuditConfig = DEFAULT_CONFIG
) -> dict[str, DataFrame]:
    """The four audit results as lazy DataFrames (nothing is computed)."""
    exports = t.exports
    flagged = flag_findings(exports, t.catalogue)
    findings = final_findings_from(t, flagged, config)
    down = t.down_sites(flagged, config)
    hour_counts = hour_site_counts(exports)
    coverage = thin_hours(hour_counts, config.coverage_threshold).select("hour_key", "n_sites")
    base = exports.sparkSession.range(1).select()
    from kpisentry.plans.funnel import stage_counts

    # Counted in one pass over the flagged rows, without the finding rows.
    summary = summary_from_stages(
        base, hour_counts, stage_counts(t, config, exports=exports), config.coverage_threshold
    )
    return {
        "findings": findings,
        "coverage_gaps": coverage,
        "down_sites": down,
        "summary": summary,
    }


def daily_kpi_audit(t: AuditTables, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """The 17-line summary of one audit, as a lazy DataFrame."""
    return audit_results(t, config)["summary"]


def read_audit_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read one written audit result with its fixed schema (works when empty)."""
    return spark.read.schema(OUTPUT_SCHEMAS[name]).parquet(os.path.join(out_dir, name))


def run_audit(
    spark: SparkSession,
    t: AuditTables,
    out_dir: str,
    config: AuditConfig = DEFAULT_CONFIG,
) -> dict[str, str]:
    """Run the audit and write its four results below ``out_dir``:
    findings (partitioned by tech and check_name), coverage_gaps, down_sites
    and summary. A rerun into the same folder replaces the previous output.

    The export rows are scanned twice: once narrowly for the hour counts and
    once for the checks. Flagged rows of commissioned sites are kept on
    executors while both findings and down sites are derived from them (all
    others would fall out of both); the summary is counted from the written
    results.
    """
    paths = {name: os.path.join(out_dir, name) for name in OUTPUT_SCHEMAS}
    exports = t.exports
    hour_counts = hour_site_counts(exports).persist(StorageLevel.MEMORY_AND_DISK)
    flagged = commissioned_only(flag_findings(exports, t.catalogue), t.site_register, config).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        findings = final_findings_from(t, flagged, config)
        (
            findings.write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy("tech", "check_name")
            .parquet(paths["findings"])
        )
        down = t.down_sites(flagged, config)
        down.write.mode("overwrite").parquet(paths["down_sites"])
        coverage = thin_hours(hour_counts, config.coverage_threshold).select(
            "hour_key", "n_sites"
        )
        coverage.coalesce(1).write.mode("overwrite").parquet(paths["coverage_gaps"])
        summary = summarize_counts(
            spark.range(1).select(),
            hour_counts,
            read_audit_output(spark, out_dir, "findings"),
            read_audit_output(spark, out_dir, "down_sites"),
            config.coverage_threshold,
        )
        summary.coalesce(1).write.mode("overwrite").parquet(paths["summary"])
    finally:
        flagged.unpersist()
        hour_counts.unpersist()
    return paths


def day_of(hour_key: str = "hour_key"):
    """The day (YYYY-MM-DD) of a well-formed hour key, else null."""
    return F.when(hour_key_is_valid(hour_key), F.substring(hour_key, 1, 10))


def audit_by_day(t: AuditTables, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """The 17 summary lines for every day, each day audited on its own rows
    (lookups whole). Rows without a well-formed hour key belong to no day.

    All days are computed in one plan with the day as an extra grouping key,
    not by a loop over days; finding and down-site counts come from one
    pass of stage counting, with a narrow second scan for the hour counts.
    """
    from kpisentry.plans.funnel import stage_counts

    exports = t.exports.withColumn("day", day_of()).where(F.col("day").isNotNull())
    stages = stage_counts(t, config, exports=exports.drop("day"), by=("day",))
    hour_counts = hour_site_counts(exports, by=("day",))
    days = hour_counts.select("day").distinct()
    return summary_from_stages(
        days, hour_counts, stages, config.coverage_threshold, by=("day",)
    ).select("day", "ord", "test", "result")


def write_audit_by_day(
    spark: SparkSession,
    t: AuditTables,
    out_dir: str,
    days: list[str] | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> str:
    """Write one summary partition per day below ``out_dir``. Only the days
    computed (all, or the given ones) are replaced; other days stay."""
    path = os.path.join(out_dir, "summary_by_day")
    tables = t
    if days is not None:
        kpi = t.kpi_hourly.where(day_of().isin(*days))
        tables = replace(t, kpi_hourly=kpi)
    result = audit_by_day(tables, config)
    (
        result.repartition("day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )
    return path
