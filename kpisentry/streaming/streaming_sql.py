"""Reference SQL (DuckDB dialect) for what the streaming jobs hold once the
whole landing table has been streamed."""

from __future__ import annotations

from kpisentry.plans.audit_sql import FINAL_FINDINGS_SQL, valid_hour, with_audit

STREAMING_KPI_FINDINGS_SQL = FINAL_FINDINGS_SQL

STREAMING_DOWN_SITE_COUNTS_SQL = with_audit("SELECT CAST(tech AS INTEGER) AS tech, site, n_hours FROM down_counts")

STREAMING_SITE_COVERAGE_SQL = with_audit(
    f"""
SELECT hour_key, count(DISTINCT site) AS n_sites, count(DISTINCT site) <= 10900 AS thin
FROM export_rows
WHERE {valid_hour('hour_key')}
  AND received_at <= CAST(hour_key || '+00' AS TIMESTAMPTZ) + INTERVAL 7 HOUR
GROUP BY hour_key
"""
)

LATE_FILE_ALERTS_SQL = """
SELECT * FROM (
  SELECT source_file, any_value(region) AS region,
         nullif(regexp_extract(source_file, '_([0-9]{10})_', 1), '') AS file_hour,
         min(received_at) AS received_at,
         epoch(min(received_at) - (strptime(nullif(regexp_extract(source_file, '_([0-9]{10})_', 1), ''), '%Y%m%d%H')::TIMESTAMP AT TIME ZONE 'UTC' + INTERVAL 1 HOUR)) / 3600.0 AS hours_late
  FROM kpi_hourly GROUP BY source_file
) WHERE hours_late > 6
"""

INCREMENTAL_EXPORT_INGEST_SQL = """
SELECT DISTINCT source_file, line_no, hour_key, site,
       nullif(regexp_extract(site, '[A-Z][0-9]{4}'), '') AS site_id, received_at,
       thr_2g, payload_2g, avail_2g, thr_3g, payload_3g, avail_3g, thr_4g, payload_4g, avail_4g
FROM kpi_hourly WHERE NOT coalesce(contains(thr_4g, '-,'), false)
"""
