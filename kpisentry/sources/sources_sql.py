"""Reference SQL (DuckDB dialect) for the scans, value functions and lookups."""

from __future__ import annotations

from kpisentry.config import KPI_COLUMNS, SOAC_COLUMNS
from kpisentry.plans.audit_sql import missing, num, site_id, with_audit

_EXPORTS = "(SELECT * FROM kpi_hourly WHERE NOT coalesce(contains(thr_4g, '-,'), false))"
_KPIS = ", ".join(KPI_COLUMNS)

DROP_MALFORMED_ROWS_SQL = f"SELECT * FROM {_EXPORTS}"

PARSE_NUMBER_SQL = (
    "SELECT source_file, line_no, "
    + ", ".join(f"{num(c)} AS {c}" for c in KPI_COLUMNS)
    + " FROM kpi_hourly"
)

IS_MISSING_SQL = (
    "SELECT source_file, line_no, "
    + ", ".join(f"{missing(c)} AS m_{c}" for c in KPI_COLUMNS)
    + " FROM kpi_hourly"
)

READ_KPI_EXPORTS_SQL = (
    f"SELECT source_file, line_no, hour_key, site, {site_id('site')} AS site_id, cell, region, "
    f"received_at, {_KPIS}, "
    + ", ".join(f"{num(c)} AS n_{c}" for c in KPI_COLUMNS)
    + f" FROM {_EXPORTS}"
)

KBPS_TO_MBYTES_SQL = "\nUNION ALL\n".join(
    f"SELECT source_file, line_no, {g} AS tech, {num(f'thr_{g}g')} AS thr_kbps, "
    f"round_even({num(f'thr_{g}g')} / 8 / 1024 * 100, 0) / 100 AS thr_mb FROM kpi_hourly"
    for g in (2, 3, 4)
)

EXTRACT_SITE_ID_SQL = (
    f"SELECT DISTINCT site, {site_id('site')} AS site_id FROM kpi_hourly WHERE site IS NOT NULL"
)

EXTRACT_NODE_ID_SQL = f"""
SELECT DISTINCT node, {site_id('node')} AS site_id,
       nullif(regexp_extract(node, '[A-Z][0-9]{{4}}[A-Z]'), '') AS node_id
FROM vendor_counters WHERE node IS NOT NULL
"""

_UNSYNC_LONG = """
SELECT site, label, CAST(unsync_flag AS DOUBLE) AS unsync_flag FROM (
  FROM unsync_matrix UNPIVOT INCLUDE NULLS (unsync_flag FOR label IN (COLUMNS(* EXCLUDE (site))))
)"""

_HOUR_FROM_LABEL = (
    "substr(label, 2, 4) || '-' || substr(label, 6, 2) || '-' || substr(label, 8, 2) || ' ' "
    "|| substr(label, 10, 2) || ':00:00'"
)

HOUR_LABEL_TO_KEY_SQL = f"""
SELECT label, {_HOUR_FROM_LABEL} AS hour_key FROM (
  SELECT DISTINCT label FROM ({_UNSYNC_LONG})
)
"""

LOAD_UNSYNC_FLAGS_SQL = f"""
SELECT site, {site_id('site')} AS site_id, label, {_HOUR_FROM_LABEL} AS hour_key, unsync_flag
FROM ({_UNSYNC_LONG})
"""

LOAD_SITE_REGISTER_SQL = f"SELECT site_id, {', '.join(SOAC_COLUMNS)} FROM site_register"

LOAD_DEACTIVATED_LIST_SQL = (
    f"SELECT entity_id, entity_name, {site_id('entity_name')} AS site_id FROM deactivated_entities"
)

KPIS_BY_TECHNOLOGY_SQL = "\nUNION ALL\n".join(
    f"SELECT source_file, line_no, hour_key, site, {g} AS tech, thr_{g}g AS thr, "
    f"payload_{g}g AS payload, avail_{g}g AS avail FROM {_EXPORTS}"
    for g in (2, 3, 4)
)

_COUNTER_NAMES = ("dl_volume_kbyte", "dl_active_ms", "sessions_avg")


def _vendor(v: str) -> str:
    cols = ", ".join(f"{num(c)} AS {v.lower()}_{c}" for c in _COUNTER_NAMES)
    return f"(SELECT tech, node, hour_key, {cols} FROM vendor_counters WHERE vendor = '{v}')"


_ALL_COUNTERS = ", ".join(f"{v}_{c}" for v in ("va", "vb", "vc") for c in _COUNTER_NAMES)

VENDOR_COUNTERS_CTE = f"""
ab AS (
  SELECT coalesce(a.tech, b.tech) AS tech, coalesce(a.node, b.node) AS node,
         coalesce(a.hour_key, b.hour_key) AS hour_key,
         a.* EXCLUDE (tech, node, hour_key), b.* EXCLUDE (tech, node, hour_key)
  FROM {_vendor('VA')} a FULL OUTER JOIN {_vendor('VB')} b
    ON a.tech = b.tech AND a.node = b.node AND a.hour_key = b.hour_key
),
merged AS (
  SELECT coalesce(ab.tech, c.tech) AS tech, coalesce(ab.node, c.node) AS node,
         coalesce(ab.hour_key, c.hour_key) AS hour_key,
         ab.* EXCLUDE (tech, node, hour_key), c.* EXCLUDE (tech, node, hour_key)
  FROM ab FULL OUTER JOIN {_vendor('VC')} c
    ON ab.tech = c.tech AND ab.node = c.node AND ab.hour_key = c.hour_key
),
counters AS (
  SELECT tech, node, hour_key, {site_id('node')} AS site_id,
         nullif(regexp_extract(node, '[A-Z][0-9]{{4}}[A-Z]'), '') AS node_id, {_ALL_COUNTERS}
  FROM merged
)"""

READ_VENDOR_COUNTERS_SQL = f"WITH {VENDOR_COUNTERS_CTE}\nSELECT * FROM counters"


def _attach(tech: int, counter_tech: str, node_id: bool) -> str:
    extra = "c.node_id, " if node_id else ""
    return with_audit(
        f"""
SELECT f.tech, f.source_file, f.line_no, f.hour_key, f.site, f.site_id, f.thr, f.payload, f.avail,
       f.unsync_flag, c.node, {extra}{', '.join('c.' + x for x in _ALL_COUNTERS.split(', '))}
FROM (SELECT * FROM final_findings WHERE tech = {tech} AND check_name = 'throughput') f
LEFT JOIN (SELECT * FROM counters WHERE tech = '{counter_tech}') c
  ON f.site_id = c.site_id AND f.hour_key = c.hour_key
""",
        VENDOR_COUNTERS_CTE.strip(),
    )


ATTACH_COUNTERS_2G_SQL = _attach(2, "2G", False)
ATTACH_COUNTERS_4G_SQL = _attach(4, "4G", True)

EXPORT_CSV_ROUNDTRIP_SQL = f"""
SELECT DISTINCT source_file, line_no, nullif(hour_key, '') AS hour_key, nullif(site, '') AS site,
  {', '.join(f"nullif({c}, '') AS {c}" for c in KPI_COLUMNS)}
FROM {_EXPORTS}
"""
