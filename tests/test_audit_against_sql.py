"""The audit operators against their reference SQL, on the sf0.01 tables and
on the small table copy with nulls, repeated rows and repeated keys."""

import pytest

from kpisentry import jobs
from kpisentry.plans import audit_sql as sql
from tests.conftest import assert_same_rows, duck

CASES = [
    (jobs.check_throughput, sql.CHECK_THROUGHPUT_SQL),
    (jobs.check_payload, sql.CHECK_PAYLOAD_SQL),
    (jobs.check_availability, sql.CHECK_AVAILABILITY_SQL),
    (jobs.check_all_down, sql.CHECK_ALL_DOWN_SQL),
    (jobs.keep_commissioned, sql.KEEP_COMMISSIONED_SQL),
    (jobs.exclude_deactivated, sql.EXCLUDE_DEACTIVATED_SQL),
    (jobs.exclude_unsynced, sql.FINAL_FINDINGS_SQL),
    (jobs.check_site_coverage, sql.CHECK_SITE_COVERAGE_SQL),
    (jobs.summarize_down_sites, sql.SUMMARIZE_DOWN_SITES_SQL),
    (jobs.deactivation_audit, sql.DEACTIVATION_AUDIT_SQL),
    (jobs.order_down_sites, sql.ORDER_DOWN_SITES_SQL),
    (jobs.daily_kpi_audit, sql.DAILY_AUDIT_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, query):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir), query)
