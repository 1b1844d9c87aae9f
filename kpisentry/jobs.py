"""Runnable jobs: each takes a session and the folder of landing tables and
returns the job's result as a DataFrame.

These are the entry points a scheduler (or a notebook) calls. Jobs whose
purpose includes writing (audits, ingests, streams) write below a fresh
folder under ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpisentry.config import DEFAULT_CONFIG
from kpisentry import functions as fn
from kpisentry.operators import checks as chk
from kpisentry.operators.coverage import check_site_coverage as _coverage
from kpisentry.operators.down_sites import order_down_sites as _order_down_sites
from kpisentry.operators.exclusions import (
    deactivation_audit as _deactivation_audit,
)
from kpisentry.operators.exclusions import exclude_deactivated as _exclude_deactivated
from kpisentry.operators.exclusions import keep_commissioned as _keep_commissioned
from kpisentry.operators.reshape import catalogue_from_table, kpis_by_technology as _by_tech
from kpisentry.plans import audit
from kpisentry.session import work_dir
from kpisentry.sources import exports as ex
from kpisentry.sources import lookups as lk
from kpisentry.sources import vendor as vd
from kpisentry.sources.tables import read_table


def _tables(spark: SparkSession, tables_dir: str) -> audit.AuditTables:
    return audit.load_audit_tables(spark, tables_dir)


def _kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "kpi_hourly")


# --- scans and value functions -------------------------------------------


def read_kpi_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed export table (malformed 4G rows dropped and counted,
    every KPI parsed) and return it, read back."""
    path = work_dir(spark, "typed_exports")
    ex.write_kpi_exports(spark, _kpi(spark, tables_dir), path)
    return spark.read.parquet(f"{path}/rows")


def quarantine_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean and quarantined export lines apart; return the quarantined ones with their reasons."""
    path = work_dir(spark, "quarantine")
    lines = _kpi(spark, tables_dir)
    ex.write_quarantine(lines, path)
    schema = lines.withColumn("reasons", ex.quarantine_reasons()).withColumn("clean", F.lit(True)).schema
    return spark.read.schema(schema).parquet(path).where("not clean").select(
        "source_file", "line_no", "region", "received_at", "hour_key", "site", "reasons"
    )


def drop_malformed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.drop_malformed_rows(_kpi(spark, tables_dir))


def parse_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.parsed_cells(_kpi(spark, tables_dir))


def is_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.missing_cells(_kpi(spark, tables_dir))


def kbps_to_mbytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalogue = catalogue_from_table(read_table(spark, tables_dir, "kpi_catalogue"))
    long = _by_tech(_kpi(spark, tables_dir), catalogue, keep=("source_file", "line_no"))
    return long.select(
        "source_file",
        "line_no",
        "tech",
        fn.parse_number("thr").alias("thr_kbps"),
    ).withColumn("thr_mb", fn.kbps_to_mbytes("thr_kbps"))


def extract_site_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    sites = _kpi(spark, tables_dir).where(F.col("site").isNotNull()).select("site").distinct()
    return sites.select("site", fn.extract_site_id("site").alias("site_id"))


def extract_node_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vd.node_ids(read_table(spark, tables_dir, "vendor_counters"))


def hour_label_to_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.hour_labels(read_table(spark, tables_dir, "unsync_matrix"))


def kpis_by_technology(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalogue = catalogue_from_table(read_table(spark, tables_dir, "kpi_catalogue"))
    return _by_tech(ex.drop_malformed_rows(_kpi(spark, tables_dir)), catalogue)


# --- lookups -----------------------------------------------------------------


def load_site_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.load_site_register(read_table(spark, tables_dir, "site_register"))


def load_deactivated_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.load_deactivated_list(read_table(spark, tables_dir, "deactivated_entities"))


def load_unsync_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.load_unsync_flags(read_table(spark, tables_dir, "unsync_matrix"))


def read_vendor_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vd.read_vendor_counters(read_table(spark, tables_dir, "vendor_counters"))


# --- checks, exclusions, summaries --------------------------------------------


def check_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return chk.check_throughput(t.exports, t.catalogue)


def check_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return chk.check_payload(t.exports, t.catalogue)


def check_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return chk.check_availability(t.exports, t.catalogue)


def check_all_down(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return chk.check_all_down(t.exports, t.catalogue)


def _commissioned(t: audit.AuditTables) -> DataFrame:
    flagged = chk.flag_findings(t.exports, t.catalogue)
    return _keep_commissioned(flagged, t.site_register)


def keep_commissioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _commissioned(_tables(spark, tables_dir))


def exclude_deactivated(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    kept = _commissioned(t).where(F.col("tech") == 2)
    return _exclude_deactivated(kept, t.deactivated_entities)


def exclude_unsynced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final findings of every check and technology."""
    return audit.final_findings(_tables(spark, tables_dir))


def check_site_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return _coverage(t.exports, DEFAULT_CONFIG.coverage_threshold)


def summarize_down_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return t.down_sites(chk.flag_findings(t.exports, t.catalogue))


def deactivation_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return _deactivation_audit(_commissioned(t), t.deactivated_entities)


def order_down_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _order_down_sites(summarize_down_sites(spark, tables_dir))


def daily_kpi_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole audit, write its four results, return the summary."""
    out = work_dir(spark, "daily_kpi_audit")
    audit.run_audit(spark, _tables(spark, tables_dir), out)
    return audit.read_audit_output(spark, out, "summary")


def audit_backfill_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit every day on its own rows and write one summary partition per day."""
    out = work_dir(spark, "audit_backfill")
    path = audit.write_audit_by_day(spark, _tables(spark, tables_dir), out)
    return spark.read.schema("ord int, test string, result bigint, day string").parquet(path).select(
        "day", "ord", "test", "result"
    )


# --- diagnosis and funnel ------------------------------------------------------


def _final_with(t: audit.AuditTables, extra: tuple[str, ...] = ()) -> DataFrame:
    return audit.final_findings(t, extra=extra)


def attach_counters_2g(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kpisentry.operators.counters import attach_counters_2g as attach

    t = _tables(spark, tables_dir)
    # Filtered before the vendors are merged: no filter moves below a full join.
    rows = read_table(spark, tables_dir, "vendor_counters").where(F.col("tech") == "2G")
    counters = vd.read_vendor_counters(rows)
    return attach(_final_with(t), counters)


def attach_counters_4g(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kpisentry.operators.counters import attach_counters_4g as attach

    t = _tables(spark, tables_dir)
    # Filtered before the vendors are merged: no filter moves below a full join.
    rows = read_table(spark, tables_dir, "vendor_counters").where(F.col("tech") == "4G")
    counters = vd.read_vendor_counters(rows)
    return attach(_final_with(t), counters)


def exclusion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kpisentry.plans.funnel import exclusion_funnel as funnel

    return funnel(_tables(spark, tables_dir))


# --- reports over final findings ------------------------------------------------


def findings_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kpisentry.operators.reports import findings_by_region as by_region

    return by_region(_final_with(_tables(spark, tables_dir), ("region",)))


def worst_sites_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kpisentry.operators.reports import worst_sites_top_k as top_k

    return top_k(_final_with(_tables(spark, tables_dir)), k=20)


def findings_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kpisentry.operators.reports import findings_day_over_day as dod

    t = _tables(spark, tables_dir)
    return dod(t.exports, _final_with(t))


def approx_findings_heavy_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kpisentry.operators.reports import heavy_finding_sites

    return heavy_finding_sites(_final_with(_tables(spark, tables_dir)), share=0.01)


def approx_sites_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kpisentry.operators.reports import approx_sites_per_hour as approx

    return approx(ex.drop_malformed_rows(_kpi(spark, tables_dir)))


def approx_kpi_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kpisentry.operators.reports import approx_kpi_quantiles as quantiles

    t = _tables(spark, tables_dir)
    return quantiles(t.exports, t.catalogue)


# --- data quality ---------------------------------------------------------------


def file_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kpisentry.operators.quality import file_quality_report as report

    return report(_kpi(spark, tables_dir))


def cell_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kpisentry.operators.quality import cell_value_profile as profile

    return profile(ex.drop_malformed_rows(_kpi(spark, tables_dir)))


def register_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kpisentry.operators.quality import register_anomalies as anomalies

    return anomalies(read_table(spark, tables_dir, "site_register"))


def unsync_flag_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kpisentry.operators.quality import unsync_flag_anomalies as anomalies

    return anomalies(lk.load_unsync_flags(read_table(spark, tables_dir, "unsync_matrix")))


def site_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kpisentry.operators.quality import site_name_variants as variants

    return variants(ex.drop_malformed_rows(_kpi(spark, tables_dir)))


def vendor_node_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kpisentry.operators.quality import vendor_node_conflicts as conflicts

    return conflicts(read_table(spark, tables_dir, "vendor_counters"))


def duplicate_site_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kpisentry.operators.quality import duplicate_site_hours as dups

    return dups(ex.drop_malformed_rows(_kpi(spark, tables_dir)))


def missing_site_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kpisentry.operators.quality import missing_site_hours as gaps

    return gaps(ex.drop_malformed_rows(_kpi(spark, tables_dir)))


def missing_region_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kpisentry.operators.quality import missing_region_files as gaps

    return gaps(_kpi(spark, tables_dir))


# --- lookup consistency ------------------------------------------------------------


def unregistered_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kpisentry.operators.traffic import unregistered_sites as unregistered

    t = _tables(spark, tables_dir)
    return unregistered(t.exports, t.site_register)


def uncommissioned_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kpisentry.operators.traffic import uncommissioned_traffic as uncommissioned

    t = _tables(spark, tables_dir)
    return uncommissioned(t.exports, t.site_register, t.catalogue)


def deactivated_with_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kpisentry.operators.traffic import deactivated_with_traffic as with_traffic

    t = _tables(spark, tables_dir)
    return with_traffic(t.exports, t.deactivated_entities, t.catalogue)


def unsync_hours_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kpisentry.operators.traffic import unsync_hours_per_site as per_site

    return per_site(lk.load_unsync_flags(read_table(spark, tables_dir, "unsync_matrix")))


# --- current site-hour rows ---------------------------------------------------------


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kpisentry.operators.current import current_site_hours

    return current_site_hours(ex.drop_malformed_rows(_kpi(spark, tables_dir)))


def current_kpi_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final findings over the current (deduplicated) site-hour rows."""
    return audit.final_findings(_tables(spark, tables_dir), exports=_current(spark, tables_dir))


def findings_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings of each day as first reported and as they stand now."""
    from kpisentry.plans.restatement import findings_restatement as restatement

    return restatement(_tables(spark, tables_dir))


def controller_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which several sites of one controller were down together."""
    from kpisentry.operators.controllers import controller_outages as outages

    t = _tables(spark, tables_dir)
    return outages(t.exports, current_kpi_findings(spark, tables_dir), t.site_register)


def revision_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kpisentry.operators.current import revision_changes as changes

    return changes(ex.drop_malformed_rows(_kpi(spark, tables_dir)))


def site_daily_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kpisentry.operators.current import site_daily_kpi as daily

    return daily(_current(spark, tables_dir))


def network_hourly_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kpisentry.operators.current import network_hourly_kpi as hourly

    return hourly(_current(spark, tables_dir))


def site_hour_of_day_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kpisentry.operators.current import site_hour_of_day_baseline as baseline

    return baseline(_current(spark, tables_dir))


def outage_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kpisentry.operators.current import outage_episodes as episodes

    return episodes(ex.drop_malformed_rows(_kpi(spark, tables_dir)))


# --- streams and incremental tables ---------------------------------------------
#
# The export table is one file or a folder that receives files continuously.


def _landing_path(tables_dir: str) -> str:
    """The export table as a path pattern, which a stream accepts for a file and for a folder alike."""
    return f"{tables_dir}/{{kpi_hourly}}.parquet"


def streaming_kpi_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream export rows through the audit into an append-only findings table."""
    import os

    from kpisentry.streaming.findings import start_findings_stream
    from kpisentry.streaming.landing import read_landing_stream, read_or_empty

    base = work_dir(spark, "streaming_findings")
    out, ck = os.path.join(base, "findings"), os.path.join(base, "checkpoint")
    stream = read_landing_stream(spark, _landing_path(tables_dir))
    start_findings_stream(spark, stream, _tables(spark, tables_dir), out, ck).awaitTermination()
    return read_or_empty(spark, out, audit.FINDINGS_SCHEMA)


def streaming_site_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-hour reporting-site counts over the stream (6 h lateness)."""
    import os

    from kpisentry.streaming.coverage import current_coverage, start_coverage_stream
    from kpisentry.streaming.landing import read_landing_stream

    base = work_dir(spark, "streaming_coverage")
    out, ck = os.path.join(base, "coverage"), os.path.join(base, "checkpoint")
    stream = read_landing_stream(spark, _landing_path(tables_dir))
    start_coverage_stream(stream, out, ck, 6.0).awaitTermination()
    return current_coverage(spark, out, DEFAULT_CONFIG.coverage_threshold).select(
        "hour_key", "n_sites", "thin"
    )


def streaming_down_site_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running all-down hour counts per technology and raw site name."""
    import os

    from kpisentry.streaming.counters import current_down_counts, start_down_counts_stream
    from kpisentry.streaming.landing import read_landing_stream

    base = work_dir(spark, "streaming_down_counts")
    out, ck = os.path.join(base, "counts"), os.path.join(base, "checkpoint")
    catalogue = catalogue_from_table(read_table(spark, tables_dir, "kpi_catalogue"))
    stream = read_landing_stream(spark, _landing_path(tables_dir))
    start_down_counts_stream(stream, out, ck, catalogue).awaitTermination()
    return current_down_counts(spark, out)


def late_file_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per export file landing more than 6 hours after its hour."""
    import os

    from kpisentry.streaming.counters import current_alerts, start_late_file_stream
    from kpisentry.streaming.landing import read_landing_stream

    base = work_dir(spark, "late_files")
    out, ck = os.path.join(base, "alerts"), os.path.join(base, "checkpoint")
    stream = read_landing_stream(spark, _landing_path(tables_dir))
    start_late_file_stream(stream, out, ck, 6.0).awaitTermination()
    return current_alerts(spark, out)


def incremental_export_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append landed export files to the typed export table, each line once."""
    import os

    from kpisentry.streaming.ingest import TYPED_COLUMNS, read_typed_table, start_ingest_stream
    from kpisentry.streaming.landing import read_landing_stream

    base = work_dir(spark, "export_ingest")
    table, ck = os.path.join(base, "typed_exports"), os.path.join(base, "checkpoint")
    stream = read_landing_stream(spark, _landing_path(tables_dir))
    start_ingest_stream(stream, table, ck).awaitTermination()
    return read_typed_table(spark, table).select(*TYPED_COLUMNS)


def export_upsert_site_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the export rows into a current site-hour table and return it."""
    import os

    from kpisentry.plans.current_table import merge_into_current, read_current

    table = os.path.join(work_dir(spark, "current_site_hours"), "current")
    merge_into_current(spark, ex.drop_malformed_rows(_kpi(spark, tables_dir)), table)
    return read_current(spark, table)


def export_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the export rows as exporter-dialect CSV files, read them back."""
    import os

    from kpisentry.sources.csv_exports import export_csv_roundtrip as roundtrip

    out = os.path.join(work_dir(spark, "export_csv"), "files")
    return roundtrip(spark, ex.drop_malformed_rows(_kpi(spark, tables_dir)), out)


# --- learned views ------------------------------------------------------------------


def site_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites clustered by daily traffic, throughput, availability and dead hours."""
    from kpisentry.plans.models import site_profile_clusters as clusters

    return clusters(site_daily_kpi(spark, tables_dir))


def all_down_next_hour_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and evaluate the next-hour all-down model (time-based hold-out)."""
    from kpisentry.plans.models import all_down_next_hour_model as fit

    t = _tables(spark, tables_dir)
    return fit(t.exports, t.catalogue)


def findings_hour_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final findings per technology, check and hour of day."""
    from kpisentry.operators.reports import findings_hour_of_day_profile as profile

    return profile(_final_with(_tables(spark, tables_dir)))


def site_findings_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive hours with final findings per site and technology."""
    from kpisentry.operators.reports import site_findings_streaks as streaks

    return streaks(_final_with(_tables(spark, tables_dir)))


def counter_throughput_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether vendor counters show traffic where the export reports none."""
    from kpisentry.operators.counters import counter_throughput_consistency as consistency

    counters = vd.read_vendor_counters(read_table(spark, tables_dir, "vendor_counters"))
    return consistency(_final_with(_tables(spark, tables_dir)), counters)
