"""Scans, lookups, reports, profiles and current-row KPIs against their
reference SQL, on the sf0.01 tables and on the table copy with odd rows."""

import pytest

from kpisentry import jobs
from kpisentry.operators import reports_sql as rs
from kpisentry.plans import audit_sql as aus
from kpisentry.sources import sources_sql as ss
from tests.conftest import assert_same_rows, duck

CASES = [
    (jobs.drop_malformed_rows, ss.DROP_MALFORMED_ROWS_SQL),
    (jobs.parse_number, ss.PARSE_NUMBER_SQL),
    (jobs.is_missing, ss.IS_MISSING_SQL),
    (jobs.kbps_to_mbytes, ss.KBPS_TO_MBYTES_SQL),
    (jobs.extract_site_id, ss.EXTRACT_SITE_ID_SQL),
    (jobs.extract_node_id, ss.EXTRACT_NODE_ID_SQL),
    (jobs.hour_label_to_key, ss.HOUR_LABEL_TO_KEY_SQL),
    (jobs.kpis_by_technology, ss.KPIS_BY_TECHNOLOGY_SQL),
    (jobs.load_site_register, ss.LOAD_SITE_REGISTER_SQL),
    (jobs.load_deactivated_list, ss.LOAD_DEACTIVATED_LIST_SQL),
    (jobs.load_unsync_flags, ss.LOAD_UNSYNC_FLAGS_SQL),
    (jobs.read_vendor_counters, ss.READ_VENDOR_COUNTERS_SQL),
    (jobs.read_kpi_exports, ss.READ_KPI_EXPORTS_SQL),
    (jobs.attach_counters_2g, ss.ATTACH_COUNTERS_2G_SQL),
    (jobs.attach_counters_4g, ss.ATTACH_COUNTERS_4G_SQL),
    (jobs.exclusion_funnel, aus.EXCLUSION_FUNNEL_SQL),
    (jobs.findings_by_region, rs.FINDINGS_BY_REGION_SQL),
    (jobs.worst_sites_top_k, rs.WORST_SITES_TOP_K_SQL),
    (jobs.findings_day_over_day, rs.FINDINGS_DAY_OVER_DAY_SQL),
    (jobs.approx_findings_heavy_sites, rs.APPROX_FINDINGS_HEAVY_SITES_SQL),
    (jobs.file_quality_report, rs.FILE_QUALITY_REPORT_SQL),
    (jobs.cell_value_profile, rs.CELL_VALUE_PROFILE_SQL),
    (jobs.register_anomalies, rs.REGISTER_ANOMALIES_SQL),
    (jobs.unsync_flag_anomalies, rs.UNSYNC_FLAG_ANOMALIES_SQL),
    (jobs.site_name_variants, rs.SITE_NAME_VARIANTS_SQL),
    (jobs.vendor_node_conflicts, rs.VENDOR_NODE_CONFLICTS_SQL),
    (jobs.duplicate_site_hours, rs.DUPLICATE_SITE_HOURS_SQL),
    (jobs.missing_site_hours, rs.MISSING_SITE_HOURS_SQL),
    (jobs.missing_region_files, rs.MISSING_REGION_FILES_SQL),
    (jobs.unregistered_sites, rs.UNREGISTERED_SITES_SQL),
    (jobs.uncommissioned_traffic, rs.UNCOMMISSIONED_TRAFFIC_SQL),
    (jobs.deactivated_with_traffic, rs.DEACTIVATED_WITH_TRAFFIC_SQL),
    (jobs.unsync_hours_per_site, rs.UNSYNC_HOURS_PER_SITE_SQL),
    (jobs.current_kpi_findings, rs.CURRENT_KPI_FINDINGS_SQL),
    (jobs.revision_changes, rs.REVISION_CHANGES_SQL),
    (jobs.site_daily_kpi, rs.SITE_DAILY_KPI_SQL),
    (jobs.network_hourly_kpi, rs.NETWORK_HOURLY_KPI_SQL),
    (jobs.site_hour_of_day_baseline, rs.SITE_HOUR_OF_DAY_BASELINE_SQL),
    (jobs.outage_episodes, rs.OUTAGE_EPISODES_SQL),
    (jobs.findings_hour_of_day_profile, rs.FINDINGS_HOUR_OF_DAY_PROFILE_SQL),
    (jobs.site_findings_streaks, rs.SITE_FINDINGS_STREAKS_SQL),
    (jobs.findings_restatement, rs.FINDINGS_RESTATEMENT_SQL),
    (jobs.quarantine_export_rows, rs.QUARANTINE_EXPORT_ROWS_SQL),
    (jobs.controller_outages, rs.CONTROLLER_OUTAGES_SQL),
    (jobs.counter_throughput_consistency, rs.COUNTER_THROUGHPUT_CONSISTENCY_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, query):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir), query)
