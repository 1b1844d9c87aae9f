"""Reference SQL (DuckDB dialect) stating what the audit queries return.

Each constant is one self-contained query over the landing tables, registered
as views under their own names. The tests run them on DuckDB and compare the
results with the Spark operators. The shared fragments below spell out the
value rules (missing, number, dead) once.
"""

from __future__ import annotations

from kpisentry.config import NA_TOKENS, SOAC_COLUMNS

_NA_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
_NUM_RE = r"(?i)^[+-]?(([0-9][0-9,]*([.][0-9]*)?|[.][0-9]+)(e[+-]?[0-9]+)?|inf|infinity)$"
_HOUR_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:00:00$"


def missing(x: str) -> str:
    return f"({x} IS NULL OR {x} IN ({_NA_LIST}))"


def num(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match(trim({x}), '{_NUM_RE}') "
        f"THEN TRY_CAST(replace(trim({x}), ',', '') AS DOUBLE) END)"
    )


def dead(x: str) -> str:
    return f"({missing(x)} OR coalesce({num(x)} <= 0, false))"


def site_id(x: str) -> str:
    return f"nullif(regexp_extract({x}, '[A-Z][0-9]{{4}}'), '')"


def valid_hour(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, '{_HOUR_RE}'), false)"


def present(x: str) -> str:
    return f"(NOT {missing(x)})"


SOAC_LIST = ", ".join(SOAC_COLUMNS)
SOAC_R = ", ".join(f"r.{c}" for c in SOAC_COLUMNS)

_BAND_TEST = (
    f"((x.tech = 2 AND {present('r.soac_2g')}) "
    f"OR (x.tech = 3 AND ({present('r.soac_u2100')} OR {present('r.soac_u900')})) "
    f"OR (x.tech = 4 AND ({present('r.soac_l1800')} OR {present('r.soac_l2600')} "
    f"OR {present('r.soac_l900')})))"
)

# Common table expressions of the audit, in pipeline order.
AUDIT_CTES = f"""
export_rows AS (
  SELECT * FROM kpi_hourly WHERE NOT coalesce(contains(thr_4g, '-,'), false)
),
long_rows AS (
  SELECT source_file, line_no, hour_key, site, region, 2 AS tech, thr_2g AS thr, payload_2g AS payload, avail_2g AS avail FROM export_rows
  UNION ALL
  SELECT source_file, line_no, hour_key, site, region, 3, thr_3g, payload_3g, avail_3g FROM export_rows
  UNION ALL
  SELECT source_file, line_no, hour_key, site, region, 4, thr_4g, payload_4g, avail_4g FROM export_rows
),
flagged AS (
  SELECT 'throughput' AS check_name, * FROM long_rows
    WHERE {dead('thr')} AND coalesce({num('payload')} > 0, false)
  UNION ALL
  SELECT 'payload', * FROM long_rows
    WHERE {dead('payload')} AND coalesce({num('thr')} > 40.96, false)
  UNION ALL
  SELECT 'availability', * FROM long_rows
    WHERE {dead('avail')} AND (coalesce({num('thr')} > 40.96, false) OR coalesce({num('payload')} > 0, false))
  UNION ALL
  SELECT 'all_down', * FROM long_rows
    WHERE {dead('avail')} AND ({missing('thr')} OR coalesce({num('thr')} <= 40.96, false)) AND {dead('payload')}
),
commissioned AS (
  SELECT x.check_name, x.tech, x.source_file, x.line_no, x.hour_key, x.site, x.thr, x.payload, x.avail,
         r.site_id, {SOAC_R}, x.region
  FROM (SELECT *, {site_id('site')} AS sid FROM flagged) x
  JOIN site_register r ON x.sid IS NOT DISTINCT FROM r.site_id
  WHERE {_BAND_TEST}
),
listed AS (
  SELECT DISTINCT {site_id('entity_name')} AS sid FROM deactivated_entities
  WHERE {site_id('entity_name')} IS NOT NULL
),
not_deactivated AS (
  SELECT * FROM commissioned c
  WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE c.tech = 2 AND l.sid = c.site_id)
),
unsync_long AS (
  SELECT site, label, unsync_flag FROM (
    FROM unsync_matrix UNPIVOT INCLUDE NULLS (unsync_flag FOR label IN (COLUMNS(* EXCLUDE (site))))
  )
),
unsync_flags AS (
  SELECT {site_id('site')} AS fsite,
         substr(label, 2, 4) || '-' || substr(label, 6, 2) || '-' || substr(label, 8, 2) || ' '
           || substr(label, 10, 2) || ':00:00' AS fhour,
         CAST(unsync_flag AS DOUBLE) AS unsync_flag
  FROM unsync_long
),
final_findings AS (
  SELECT n.*, u.unsync_flag
  FROM not_deactivated n
  LEFT JOIN unsync_flags u ON n.site_id IS NOT DISTINCT FROM u.fsite AND n.hour_key = u.fhour
  WHERE u.unsync_flag IS DISTINCT FROM 1
),
down_counts AS (
  SELECT tech, site, count(*) AS n_hours FROM flagged
  WHERE check_name = 'all_down' AND site IS NOT NULL AND hour_key IS NOT NULL
  GROUP BY tech, site
),
down_sites AS (
  SELECT x.tech, x.site, r.site_id, x.n_hours, {SOAC_R}
  FROM down_counts x JOIN site_register r ON {site_id('x.site')} IS NOT DISTINCT FROM r.site_id
  WHERE {_BAND_TEST}
    AND NOT EXISTS (SELECT 1 FROM listed l WHERE x.tech = 2 AND l.sid = r.site_id)
),
coverage_gaps AS (
  SELECT hour_key, count(DISTINCT site) AS n_sites FROM export_rows
  WHERE hour_key IS NOT NULL GROUP BY hour_key HAVING count(DISTINCT site) <= 10900
)
"""


def with_audit(body: str, extra_ctes: str = "") -> str:
    """The audit CTEs, optional further CTEs, then the final SELECT."""
    more = f",\n{extra_ctes}" if extra_ctes else ""
    return f"WITH {AUDIT_CTES}{more}\n{body}"


def _check_sql(name: str) -> str:
    return with_audit(
        "SELECT tech, source_file, line_no, hour_key, site, thr, payload, avail "
        f"FROM flagged WHERE check_name = '{name}'"
    )


CHECK_THROUGHPUT_SQL = _check_sql("throughput")
CHECK_PAYLOAD_SQL = _check_sql("payload")
CHECK_AVAILABILITY_SQL = _check_sql("availability")
CHECK_ALL_DOWN_SQL = _check_sql("all_down")

KEEP_COMMISSIONED_SQL = with_audit("SELECT * FROM commissioned")
EXCLUDE_DEACTIVATED_SQL = with_audit("SELECT * FROM not_deactivated WHERE tech = 2")
FINAL_FINDINGS_SQL = with_audit("SELECT * FROM final_findings")
CHECK_SITE_COVERAGE_SQL = with_audit("SELECT * FROM coverage_gaps")
SUMMARIZE_DOWN_SITES_SQL = with_audit("SELECT * FROM down_sites")

DEACTIVATION_AUDIT_SQL = with_audit(
    f"""
SELECT c.check_name, c.source_file, c.line_no, c.hour_key, c.site, c.site_id, d.entity_id, d.entity_name
FROM commissioned c JOIN deactivated_entities d
  ON c.tech = 2 AND {site_id('d.entity_name')} = c.site_id
"""
)

ORDER_DOWN_SITES_SQL = with_audit(
    """
SELECT tech,
       CAST(rank() OVER (PARTITION BY tech ORDER BY n_hours DESC, site ASC, site_id ASC NULLS LAST) AS INTEGER) AS rank,
       site, site_id, n_hours
FROM down_sites
"""
)

_SUMMARY_LABELS = """
SELECT * FROM (VALUES
  (1, 'Total Rows', 'total'), (2, 'Rows with count issue', 'coverage'),
  (3, 'Rows with 2g throughput issue', 'check:2:throughput'), (4, 'Rows with 2g payload issue', 'check:2:payload'),
  (5, 'Rows with 2g availability issue', 'check:2:availability'), (6, 'Rows with all 2g KPIs issue', 'check:2:all_down'),
  (7, 'Sites with all 2g KPIs issue', 'down:2'),
  (8, 'Rows with 3g throughput issue', 'check:3:throughput'), (9, 'Rows with 3g payload issue', 'check:3:payload'),
  (10, 'Rows with 3g availability issue', 'check:3:availability'), (11, 'Rows with all 3g KPIs issue', 'check:3:all_down'),
  (12, 'Sites with all 3g KPIs issue', 'down:3'),
  (13, 'Rows with 4g throughput issue', 'check:4:throughput'), (14, 'Rows with 4g payload issue', 'check:4:payload'),
  (15, 'Rows with 4g availability issue', 'check:4:availability'), (16, 'Rows with all 4g KPIs issue', 'check:4:all_down'),
  (17, 'Sites with all 4g KPIs issue', 'down:4')
) AS t(ord, test, key)
"""

DAILY_AUDIT_SUMMARY_SQL = with_audit(
    """
SELECT CAST(l.ord AS INTEGER) AS ord, l.test, CAST(coalesce(c.n, 0) AS BIGINT) AS result
FROM labels l LEFT JOIN counts c ON l.key = c.key
""",
    f"""
labels AS ({_SUMMARY_LABELS}),
counts AS (
  SELECT 'total' AS key, count(*) AS n FROM export_rows
  UNION ALL SELECT 'coverage', count(*) FROM coverage_gaps
  UNION ALL SELECT 'check:' || tech || ':' || check_name, count(*) FROM final_findings GROUP BY tech, check_name
  UNION ALL SELECT 'down:' || tech, count(*) FROM down_sites GROUP BY tech
)""",
)

EXCLUSION_FUNNEL_SQL = with_audit(
    """
SELECT CAST(g.tech AS INTEGER) AS tech, g.check_name,
  CAST(coalesce(f.n, dc.n, 0) AS BIGINT) AS flagged,
  CAST(coalesce(c.n, dk.n, 0) AS BIGINT) AS after_commissioned,
  CAST(coalesce(d.n, ds.n, 0) AS BIGINT) AS after_deactivated,
  CAST(coalesce(z.n, ds.n, 0) AS BIGINT) AS final
FROM grid g
LEFT JOIN f USING (tech, check_name) LEFT JOIN c USING (tech, check_name)
LEFT JOIN d USING (tech, check_name) LEFT JOIN z USING (tech, check_name)
LEFT JOIN dc USING (tech, check_name) LEFT JOIN dk USING (tech, check_name)
LEFT JOIN ds USING (tech, check_name)
""",
    f"""
grid AS (
  SELECT * FROM (VALUES (2), (3), (4)) t(tech)
  CROSS JOIN (VALUES ('throughput'), ('payload'), ('availability'), ('all_down'), ('down_sites')) c(check_name)
),
f AS (SELECT tech, check_name, count(*) n FROM flagged GROUP BY ALL),
c AS (SELECT tech, check_name, count(*) n FROM commissioned GROUP BY ALL),
d AS (SELECT tech, check_name, count(*) n FROM not_deactivated GROUP BY ALL),
z AS (SELECT tech, check_name, count(*) n FROM final_findings GROUP BY ALL),
dc AS (SELECT tech, 'down_sites' AS check_name, count(*) n FROM down_counts GROUP BY ALL),
dk AS (
  SELECT x.tech, 'down_sites' AS check_name, count(*) n
  FROM down_counts x JOIN site_register r ON {site_id('x.site')} IS NOT DISTINCT FROM r.site_id
  WHERE {_BAND_TEST} GROUP BY ALL
),
ds AS (SELECT tech, 'down_sites' AS check_name, count(*) n FROM down_sites GROUP BY ALL)""",
)
