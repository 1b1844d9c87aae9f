"""Reference SQL (DuckDB dialect) for the reports, profiles, lookup checks and
current-row KPIs. Each constant is a self-contained query over the landing
tables; the tests compare it with the Spark operator of the same name."""

from __future__ import annotations

from kpisentry.config import KPI_COLUMNS
from kpisentry.sources.sources_sql import VENDOR_COUNTERS_CTE
from kpisentry.plans.audit_sql import (
    dead,
    missing,
    num,
    present,
    site_id,
    valid_hour,
    with_audit,
)

_EXPORTS = "(SELECT * FROM kpi_hourly WHERE NOT coalesce(contains(thr_4g, '-,'), false))"

FINDINGS_BY_REGION_SQL = with_audit(
    """
SELECT region, tech, check_name, count(*) AS n_findings,
       count(DISTINCT site_id) + max(CASE WHEN site_id IS NULL THEN 1 ELSE 0 END) AS n_sites
FROM final_findings GROUP BY region, tech, check_name
"""
)

WORST_SITES_TOP_K_SQL = with_audit(
    """
SELECT * FROM (
  SELECT tech,
         CAST(row_number() OVER (PARTITION BY tech ORDER BY count(*) DESC, site_id) AS INTEGER) AS rank,
         site_id, count(*) AS n_findings
  FROM final_findings WHERE site_id IS NOT NULL GROUP BY tech, site_id
) WHERE rank <= 20
"""
)

FINDINGS_DAY_OVER_DAY_SQL = with_audit(
    """
SELECT g.tech, g.check_name, g.day, coalesce(c.n, 0) AS n_findings,
       CASE WHEN p.day IS NOT NULL THEN coalesce(pc.n, 0) END AS n_prev,
       CASE WHEN p.day IS NOT NULL THEN coalesce(c.n, 0) - coalesce(pc.n, 0) END AS delta
FROM grid g
LEFT JOIN counts c ON c.tech = g.tech AND c.check_name = g.check_name AND c.day = g.day
LEFT JOIN days p ON p.day = strftime(CAST(g.day AS DATE) - INTERVAL 1 DAY, '%Y-%m-%d')
LEFT JOIN counts pc ON pc.tech = g.tech AND pc.check_name = g.check_name AND pc.day = p.day
""",
    f"""
days AS (SELECT DISTINCT substr(hour_key, 1, 10) AS day FROM export_rows WHERE {valid_hour('hour_key')}),
grid AS (
  SELECT CAST(t.tech AS INTEGER) AS tech, c.check_name, d.day FROM days d
  CROSS JOIN (VALUES (2), (3), (4)) t(tech)
  CROSS JOIN (VALUES ('throughput'), ('payload'), ('availability'), ('all_down')) c(check_name)
),
counts AS (
  SELECT tech, check_name, substr(hour_key, 1, 10) AS day, count(*) AS n FROM final_findings
  WHERE {valid_hour('hour_key')} GROUP BY ALL
)""",
)

APPROX_FINDINGS_HEAVY_SITES_SQL = with_audit(
    """
SELECT site_id, count(*) AS est_count FROM final_findings WHERE site_id IS NOT NULL
GROUP BY site_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM final_findings WHERE site_id IS NOT NULL)
"""
)

_junk_terms = " + ".join(
    f"CAST((NOT {missing(c)} AND {num(c)} IS NULL) AS BIGINT)" for c in KPI_COLUMNS
)
_missing_terms = " + ".join(f"CAST({missing(c)} AS BIGINT)" for c in KPI_COLUMNS)

FILE_QUALITY_REPORT_SQL = f"""
SELECT source_file, count(*) AS n_rows, count(DISTINCT line_no) AS n_lines,
  sum({_missing_terms}) AS n_missing,
  sum({_junk_terms}) AS n_junk,
  sum(CAST(coalesce(contains(thr_4g, '-,'), false) AS BIGINT)) AS n_malformed_4g,
  sum(CAST(NOT {valid_hour('hour_key')} AS BIGINT)) AS n_bad_hour,
  sum(CAST({site_id('site')} IS NULL AS BIGINT)) AS n_no_site_id
FROM kpi_hourly GROUP BY source_file
"""

CELL_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
  count(*) FILTER (WHERE {c} IS NULL) AS n_null,
  count(*) FILTER (WHERE {c} IS NOT NULL AND {missing(c)}) AS n_na_token,
  count(*) FILTER (WHERE {num(c)} IS NOT NULL) AS n_number,
  count(*) FILTER (WHERE NOT {missing(c)} AND {num(c)} IS NULL) AS n_junk,
  count(*) FILTER (WHERE {num(c)} = 0) AS n_zero,
  count(*) FILTER (WHERE {num(c)} < 0) AS n_negative,
  count(*) FILTER (WHERE {num(c)} IS NOT NULL AND contains({c}, ',')) AS n_commas
FROM {_EXPORTS}"""
    for c in KPI_COLUMNS
)

REGISTER_ANOMALIES_SQL = """
SELECT * FROM (
  SELECT site_id, count(*) AS n_rows,
    CASE WHEN site_id IS NULL THEN 'null'
         WHEN NOT regexp_full_match(site_id, '[A-Z][0-9]{4}') THEN 'malformed'
         WHEN count(*) > 1 THEN 'repeated' END AS issue
  FROM site_register GROUP BY site_id
) WHERE issue IS NOT NULL
"""

_UNSYNC_FLAGS = f"""
unsync_long AS (
  SELECT site, label, CAST(unsync_flag AS DOUBLE) AS unsync_flag FROM (
    FROM unsync_matrix UNPIVOT INCLUDE NULLS (unsync_flag FOR label IN (COLUMNS(* EXCLUDE (site))))
  )
),
flags AS (
  SELECT {site_id('site')} AS site_id,
         substr(label, 2, 4) || '-' || substr(label, 6, 2) || '-' || substr(label, 8, 2) || ' '
           || substr(label, 10, 2) || ':00:00' AS hour_key,
         unsync_flag
  FROM unsync_long
)"""

UNSYNC_FLAG_ANOMALIES_SQL = f"""
WITH {_UNSYNC_FLAGS},
labels AS (SELECT {site_id('site')} AS site_id, count(*) AS n_labels FROM unsync_matrix GROUP BY 1),
odd AS (
  SELECT site_id, count(*) FILTER (WHERE unsync_flag IS NOT NULL AND unsync_flag NOT IN (0, 1)) AS n_odd_flags
  FROM flags GROUP BY site_id
),
conflicts AS (
  SELECT site_id, count(*) AS n_conflicts FROM (
    SELECT site_id, hour_key FROM flags GROUP BY site_id, hour_key
    HAVING bool_or(unsync_flag = 1) AND bool_or(unsync_flag IS DISTINCT FROM 1)
  ) GROUP BY site_id
)
SELECT l.site_id, l.n_labels, o.n_odd_flags, coalesce(c.n_conflicts, 0) AS n_conflicts
FROM labels l
JOIN odd o ON l.site_id IS NOT DISTINCT FROM o.site_id
LEFT JOIN conflicts c ON l.site_id IS NOT DISTINCT FROM c.site_id
WHERE l.site_id IS NULL OR l.n_labels > 1 OR o.n_odd_flags > 0
"""

SITE_NAME_VARIANTS_SQL = f"""
SELECT {site_id('site')} AS site_id, count(DISTINCT site) AS n_names,
       list_sort(list(DISTINCT site)) AS names, count(*) AS n_rows
FROM {_EXPORTS} WHERE site IS NOT NULL AND {site_id('site')} IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT site) >= 2
"""

VENDOR_NODE_CONFLICTS_SQL = """
SELECT tech, node, hour_key, list_sort(list(DISTINCT vendor)) AS vendors, count(*) AS n_rows
FROM vendor_counters GROUP BY tech, node, hour_key HAVING count(DISTINCT vendor) >= 2
"""

_KPI_TUPLE = ", ".join(KPI_COLUMNS)

DUPLICATE_SITE_HOURS_SQL = f"""
SELECT site, cell, hour_key, count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
       count(DISTINCT ({_KPI_TUPLE})) = 1 AS identical
FROM {_EXPORTS} WHERE site IS NOT NULL AND hour_key IS NOT NULL
GROUP BY site, cell, hour_key HAVING count(*) > 1
"""

MISSING_SITE_HOURS_SQL = f"""
WITH e AS (SELECT {site_id('site')} AS site_id, hour_key FROM {_EXPORTS}),
sites AS (SELECT DISTINCT site_id FROM e WHERE site_id IS NOT NULL),
hours AS (SELECT DISTINCT hour_key FROM e WHERE {valid_hour('hour_key')})
SELECT s.site_id, h.hour_key FROM sites s CROSS JOIN hours h
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.site_id = s.site_id AND e.hour_key = h.hour_key)
"""

MISSING_REGION_FILES_SQL = """
WITH e AS (SELECT region, nullif(regexp_extract(source_file, '_([0-9]{10})_', 1), '') AS hour_label FROM kpi_hourly),
regions AS (SELECT DISTINCT region FROM e WHERE region IS NOT NULL),
hours AS (SELECT DISTINCT hour_label FROM e WHERE hour_label IS NOT NULL)
SELECT r.region, h.hour_label FROM regions r CROSS JOIN hours h
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.region = r.region AND e.hour_label = h.hour_label)
"""

UNREGISTERED_SITES_SQL = f"""
SELECT {site_id('site')} AS site_id, count(*) AS n_rows, count(DISTINCT site) AS n_names
FROM {_EXPORTS} e WHERE {site_id('site')} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM site_register r WHERE r.site_id = {site_id('e.site')})
GROUP BY 1
"""

_TRAFFIC = f"""
traffic AS (
  SELECT {site_id('site')} AS site_id, 2 AS tech, hour_key FROM {_EXPORTS} WHERE coalesce({num('payload_2g')} > 0, false)
  UNION ALL
  SELECT {site_id('site')}, 3, hour_key FROM {_EXPORTS} WHERE coalesce({num('payload_3g')} > 0, false)
  UNION ALL
  SELECT {site_id('site')}, 4, hour_key FROM {_EXPORTS} WHERE coalesce({num('payload_4g')} > 0, false)
)"""

UNCOMMISSIONED_TRAFFIC_SQL = f"""
WITH {_TRAFFIC},
reg AS (
  SELECT site_id,
    bool_or({present('soac_2g')}) AS on2,
    bool_or({present('soac_u2100')} OR {present('soac_u900')}) AS on3,
    bool_or({present('soac_l1800')} OR {present('soac_l2600')} OR {present('soac_l900')}) AS on4
  FROM site_register WHERE site_id IS NOT NULL GROUP BY site_id
)
SELECT t.site_id, CAST(t.tech AS INTEGER) AS tech, count(*) AS n_rows
FROM traffic t JOIN reg r ON r.site_id = t.site_id
WHERE t.site_id IS NOT NULL
  AND NOT CASE t.tech WHEN 2 THEN r.on2 WHEN 3 THEN r.on3 ELSE r.on4 END
GROUP BY t.site_id, t.tech
"""

DEACTIVATED_WITH_TRAFFIC_SQL = f"""
WITH {_TRAFFIC},
listed AS (SELECT DISTINCT {site_id('entity_name')} AS sid FROM deactivated_entities)
SELECT site_id, CAST(tech AS INTEGER) AS tech, count(*) AS n_rows,
       min(CASE WHEN {valid_hour('hour_key')} THEN hour_key END) AS first_hour,
       max(CASE WHEN {valid_hour('hour_key')} THEN hour_key END) AS last_hour
FROM traffic WHERE site_id IN (SELECT sid FROM listed WHERE sid IS NOT NULL)
GROUP BY site_id, tech
"""

UNSYNC_HOURS_PER_SITE_SQL = f"""
WITH {_UNSYNC_FLAGS},
per_hour AS (
  SELECT site_id, hour_key, bool_or(unsync_flag = 1) AS one, bool_and(unsync_flag IS NULL) AS all_null
  FROM flags WHERE site_id IS NOT NULL GROUP BY site_id, hour_key
)
SELECT site_id, substr(hour_key, 1, 10) AS day,
       count(*) FILTER (WHERE one) AS n_unsync_hours,
       count(*) FILTER (WHERE all_null) AS n_null_hours
FROM per_hour GROUP BY 1, 2 HAVING count(*) FILTER (WHERE one) > 0
"""

# Current rows: the latest delivery per (raw site, cell, hour).
CURRENT_ROWS_CTE = f"""
current_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY site, cell, hour_key ORDER BY received_at DESC, source_file DESC, line_no DESC) AS rn
    FROM {_EXPORTS} WHERE site IS NOT NULL AND hour_key IS NOT NULL
  ) WHERE rn = 1
)"""

EXPORT_UPSERT_SITE_HOUR_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT site, cell, hour_key, source_file, line_no, received_at, {_KPI_TUPLE} FROM current_rows
"""

CURRENT_KPI_FINDINGS_SQL = with_audit("SELECT * FROM final_findings").replace(
    "export_rows AS (\n  SELECT * FROM kpi_hourly WHERE NOT coalesce(contains(thr_4g, '-,'), false)\n)",
    CURRENT_ROWS_CTE.strip() + ",\nexport_rows AS (SELECT * FROM current_rows)",
    1,
)

_CHANGED = ", ".join(
    f"CASE WHEN f.{c} IS DISTINCT FROM l.{c} THEN '{c}' END" for c in KPI_COLUMNS
)

REVISION_CHANGES_SQL = f"""
WITH e AS (SELECT * FROM {_EXPORTS} WHERE site IS NOT NULL AND hour_key IS NOT NULL),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY site, cell, hour_key ORDER BY received_at, source_file, line_no) AS rf,
    row_number() OVER (PARTITION BY site, cell, hour_key ORDER BY received_at DESC, source_file DESC, line_no DESC) AS rl
  FROM e
)
SELECT f.site, f.cell, f.hour_key, f.source_file AS first_file, l.source_file AS last_file,
       list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed
FROM (SELECT * FROM ranked WHERE rf = 1) f
JOIN (SELECT * FROM ranked WHERE rl = 1) l
  ON f.site = l.site AND f.cell IS NOT DISTINCT FROM l.cell AND f.hour_key = l.hour_key
WHERE f.source_file <> l.source_file
"""

_CURRENT_LONG = f"""
cur AS (SELECT *, {site_id('site')} AS site_id FROM current_rows WHERE {valid_hour('hour_key')}),
long_cur AS (
  SELECT site_id, hour_key, 2 AS tech, thr_2g AS thr, payload_2g AS payload, avail_2g AS avail FROM cur
  UNION ALL SELECT site_id, hour_key, 3, thr_3g, payload_3g, avail_3g FROM cur
  UNION ALL SELECT site_id, hour_key, 4, thr_4g, payload_4g, avail_4g FROM cur
),
lc AS (
  SELECT site_id, hour_key, tech, {num('thr')} AS n_thr, {num('payload')} AS n_payload,
         {num('avail')} AS n_avail,
         ({dead('avail')} AND ({missing('thr')} OR coalesce({num('thr')} <= 40.96, false)) AND {dead('payload')}) AS all_down
  FROM long_cur
)"""

SITE_DAILY_KPI_SQL = f"""
WITH {CURRENT_ROWS_CTE.strip()},{_CURRENT_LONG},
per_hour AS (
  SELECT site_id, hour_key, tech, count(*) AS n, bool_and(all_down) AS dead_hour
  FROM lc WHERE site_id IS NOT NULL GROUP BY ALL
)
SELECT a.site_id, a.day, CAST(a.tech AS INTEGER) AS tech, a.n_rows, a.payload_kb, a.thr_avg, a.avail_avg, b.n_dead_hours
FROM (
  SELECT site_id, substr(hour_key, 1, 10) AS day, tech, count(*) AS n_rows,
         sum(n_payload) AS payload_kb,
         avg(CASE WHEN n_thr > 0 THEN n_thr END) AS thr_avg,
         avg(n_avail) AS avail_avg
  FROM lc WHERE site_id IS NOT NULL GROUP BY ALL
) a JOIN (
  SELECT site_id, substr(hour_key, 1, 10) AS day, tech, count(*) FILTER (WHERE dead_hour) AS n_dead_hours
  FROM per_hour GROUP BY ALL
) b USING (site_id, day, tech)
"""

NETWORK_HOURLY_KPI_SQL = f"""
WITH {CURRENT_ROWS_CTE.strip()},{_CURRENT_LONG}
SELECT hour_key, CAST(tech AS INTEGER) AS tech,
       count(DISTINCT CASE WHEN n_payload IS NOT NULL THEN site_id END) AS n_sites,
       sum(n_payload) AS payload_kb, avg(n_avail) AS avail_avg,
       count(*) FILTER (WHERE all_down) AS n_all_down
FROM lc GROUP BY hour_key, tech
"""

SITE_HOUR_OF_DAY_BASELINE_SQL = f"""
WITH {CURRENT_ROWS_CTE.strip()},{_CURRENT_LONG}
SELECT site_id, CAST(tech AS INTEGER) AS tech, CAST(substr(hour_key, 12, 2) AS INTEGER) AS hour_of_day,
       count(*) AS n_values, quantile_cont(n_thr, 0.5) AS median_thr, min(n_thr) AS min_thr, max(n_thr) AS max_thr
FROM lc WHERE site_id IS NOT NULL AND n_thr > 0 GROUP BY ALL
"""

OUTAGE_EPISODES_SQL = f"""
WITH e AS (SELECT *, {site_id('site')} AS site_id FROM {_EXPORTS} WHERE {valid_hour('hour_key')}),
long_e AS (
  SELECT site_id, hour_key, 2 AS tech, thr_2g AS thr, payload_2g AS payload, avail_2g AS avail FROM e
  UNION ALL SELECT site_id, hour_key, 3, thr_3g, payload_3g, avail_3g FROM e
  UNION ALL SELECT site_id, hour_key, 4, thr_4g, payload_4g, avail_4g FROM e
),
per_hour AS (
  SELECT site_id, tech, hour_key,
         bool_and({dead('avail')} AND ({missing('thr')} OR coalesce({num('thr')} <= 40.96, false)) AND {dead('payload')}) AS down
  FROM long_e WHERE site_id IS NOT NULL GROUP BY ALL
),
down AS (
  SELECT *, epoch(CAST(hour_key AS TIMESTAMP)) / 3600
            - row_number() OVER (PARTITION BY site_id, tech ORDER BY hour_key) AS island
  FROM per_hour WHERE down
)
SELECT site_id, CAST(tech AS INTEGER) AS tech, min(hour_key) AS start_hour, max(hour_key) AS end_hour, count(*) AS n_hours
FROM down GROUP BY site_id, tech, island
"""

FINDINGS_HOUR_OF_DAY_PROFILE_SQL = with_audit(
    f"""
SELECT tech, check_name, hour_of_day, n_findings, n_sites,
       n_findings / sum(n_findings) OVER (PARTITION BY tech, check_name) AS share
FROM (
  SELECT tech, check_name, CAST(substr(hour_key, 12, 2) AS INTEGER) AS hour_of_day,
         count(*) AS n_findings, count(DISTINCT site_id) AS n_sites
  FROM final_findings WHERE {valid_hour('hour_key')} GROUP BY ALL
)
"""
)

SITE_FINDINGS_STREAKS_SQL = with_audit(
    f"""
SELECT site_id, tech, min(hour_key) AS start_hour, max(hour_key) AS end_hour,
       count(*) AS n_hours, sum(n) AS n_findings
FROM (
  SELECT *, epoch(CAST(hour_key AS TIMESTAMP)) / 3600
            - row_number() OVER (PARTITION BY site_id, tech ORDER BY hour_key) AS island
  FROM (
    SELECT site_id, tech, hour_key, count(*) AS n FROM final_findings
    WHERE site_id IS NOT NULL AND {valid_hour('hour_key')} GROUP BY ALL
  )
) GROUP BY site_id, tech, island
"""
)


def _counter_kbps_sql(v: str) -> str:
    return f"CASE WHEN {v}_dl_active_ms > 0 THEN {v}_dl_volume_kbyte * 8 / ({v}_dl_active_ms / 1000) END"


COUNTER_THROUGHPUT_CONSISTENCY_SQL = with_audit(
    f"""
SELECT f.tech,
       CASE WHEN c.n_nodes IS NULL THEN 'no_counters'
            WHEN coalesce(c.counter_kbps > 0, false) THEN 'counters_show_traffic'
            ELSE 'counters_idle' END AS verdict,
       count(*) AS n_findings, count(DISTINCT f.site_id) AS n_sites, max(c.counter_kbps) AS max_counter_kbps
FROM (SELECT * FROM final_findings WHERE tech IN (2, 4) AND check_name = 'throughput') f
LEFT JOIN (
  SELECT CASE tech WHEN '2G' THEN 2 WHEN '4G' THEN 4 END AS tech_n, site_id, hour_key,
         count(*) AS n_nodes,
         max(greatest({_counter_kbps_sql('va')}, {_counter_kbps_sql('vb')}, {_counter_kbps_sql('vc')})) AS counter_kbps
  FROM counters GROUP BY ALL
) c ON f.tech = c.tech_n AND f.site_id = c.site_id AND f.hour_key = c.hour_key
GROUP BY 1, 2
""",
    VENDOR_COUNTERS_CTE.strip(),
)

_CELLS = "(SELECT DISTINCT source_file, line_no, cell FROM kpi_hourly)"
_REPORTED = "CAST(try_cast(substr(hour_key, 1, 10) AS DATE) AS TIMESTAMP) + INTERVAL 30 HOUR"
_KEYS = "f.site, c.cell, f.hour_key, f.tech, f.check_name"


def _findings_of(rows: str) -> str:
    """Distinct findings over the current rows among some of the landed ones."""
    sql = CURRENT_KPI_FINDINGS_SQL.replace("kpi_hourly", rows)
    return f"SELECT DISTINCT {_KEYS} FROM ({sql}) f JOIN {_CELLS} c USING (source_file, line_no)"


FINDINGS_RESTATEMENT_SQL = f"""
WITH a AS ({_findings_of(f"(SELECT * FROM kpi_hourly WHERE (received_at AT TIME ZONE 'UTC') <= {_REPORTED})")}),
b AS ({_findings_of("kpi_hourly")}),
days AS (
  SELECT DISTINCT substr(hour_key, 1, 10) AS day FROM {_EXPORTS}
  WHERE {valid_hour('hour_key')} AND try_cast(substr(hour_key, 1, 10) AS DATE) IS NOT NULL
),
grid AS (
  SELECT day, tech, check_name FROM days, (SELECT unnest([2, 3, 4]) AS tech),
    (SELECT unnest(['throughput', 'payload', 'availability', 'all_down']) AS check_name)
),
both_times AS (
  SELECT coalesce(a.hour_key, b.hour_key) AS hour_key, coalesce(a.tech, b.tech) AS tech,
         coalesce(a.check_name, b.check_name) AS check_name, a.tech IS NOT NULL AS x, b.tech IS NOT NULL AS y
  FROM a FULL JOIN b ON a.site = b.site AND coalesce(a.cell, chr(1)) = coalesce(b.cell, chr(1))
    AND a.hour_key = b.hour_key AND a.tech = b.tech AND a.check_name = b.check_name
)
SELECT g.day, CAST(g.tech AS INTEGER) AS tech, g.check_name, count(*) FILTER (WHERE x) AS n_first,
       count(*) FILTER (WHERE x AND NOT y) AS n_resolved, count(*) FILTER (WHERE y AND NOT x) AS n_added,
       count(*) FILTER (WHERE y) AS n_last
FROM grid g LEFT JOIN both_times f
  ON substr(f.hour_key, 1, 10) = g.day AND {valid_hour('f.hour_key')} AND f.tech = g.tech AND f.check_name = g.check_name
GROUP BY ALL
"""

_JUNK = " OR ".join(f"(NOT {missing(c)} AND {num(c)} IS NULL)" for c in KPI_COLUMNS)
_HOUR_EXISTS = f"{valid_hour('hour_key')} AND try_cast(substr(hour_key, 1, 10) AS DATE) IS NOT NULL AND substr(hour_key, 12, 2) < '24'"

QUARANTINE_EXPORT_ROWS_SQL = f"""
SELECT DISTINCT source_file, line_no, region, received_at, hour_key, site, list_filter([
  CASE WHEN coalesce(contains(thr_4g, '-,'), false) THEN 'malformed_4g' END,
  CASE WHEN NOT coalesce({_HOUR_EXISTS}, false) THEN 'bad_hour' END,
  CASE WHEN {site_id('site')} IS NULL THEN 'no_site_id' END,
  CASE WHEN {_JUNK} THEN 'junk_kpi' END], lambda x: x IS NOT NULL) AS reasons
FROM kpi_hourly WHERE len(reasons) > 0
"""

CONTROLLER_OUTAGES_SQL = f"""
WITH links AS (
  SELECT DISTINCT {site_id('site')} AS site_id, nullif(regexp_extract(site, 'BSC-[0-9]{{4}}'), '') AS controller FROM {_EXPORTS}
  WHERE {site_id('site')} IS NOT NULL AND regexp_matches(site, 'BSC-[0-9]{{4}}')
),
down AS (SELECT DISTINCT site_id, tech, hour_key FROM ({CURRENT_KPI_FINDINGS_SQL}) WHERE check_name = 'all_down'),
outages AS (SELECT controller, tech, hour_key, count(*) AS n_down FROM down JOIN links USING (site_id) GROUP BY ALL HAVING count(*) > 1),
here AS (SELECT DISTINCT {site_id('site')} AS site_id, hour_key FROM {_EXPORTS})
SELECT *, n_down / n_sites AS share_down FROM (
SELECT o.controller, o.tech, o.hour_key, o.n_down, count(DISTINCT l.site_id) AS n_sites
FROM outages o JOIN links l USING (controller) JOIN here h ON h.site_id = l.site_id AND h.hour_key = o.hour_key
JOIN site_register r ON r.site_id = l.site_id
WHERE (o.tech = 2 AND {present('r.soac_2g')}) OR (o.tech = 3 AND ({present('r.soac_u2100')} OR {present('r.soac_u900')}))
   OR (o.tech = 4 AND ({present('r.soac_l1800')} OR {present('r.soac_l2600')} OR {present('r.soac_l900')}))
GROUP BY ALL)
"""
