"""Approximate summaries against exact ones, and the per-day audit backfill
against audits of single days."""

import math
import os
import tempfile

from pyspark.sql import functions as F

from kpisentry import jobs
from kpisentry.plans import audit
from kpisentry.plans.audit import AuditTables, day_of, load_audit_tables, write_audit_by_day
from kpisentry.plans.audit_sql import DAILY_AUDIT_SUMMARY_SQL
from tests.conftest import duck


def test_approx_sites_per_hour_within_5_percent(spark, sf001):
    est = {r["hour_key"]: r["n_sites"] for r in jobs.approx_sites_per_hour(spark, sf001).collect()}
    exact = dict(
        duck(sf001)
        .sql(
            "SELECT hour_key, count(DISTINCT site) FROM kpi_hourly "
            "WHERE NOT coalesce(contains(thr_4g, '-,'), false) AND hour_key IS NOT NULL GROUP BY 1"
        )
        .fetchall()
    )
    assert set(est) == set(exact)
    for h, n in exact.items():
        assert abs(est[h] - n) <= 0.05 * n, h


def test_approx_quantiles_within_2_percent(spark, sf001):
    got = {(r["tech"], r["q"]): r["thr_kbps"] for r in jobs.approx_kpi_quantiles(spark, sf001).collect()}
    rows = spark.read.parquet(f"{sf001}/kpi_hourly.parquet")
    values = {g: [] for g in (2, 3, 4)}
    for r in jobs.kbps_to_mbytes(spark, sf001).join(
        rows.where(~F.coalesce(F.col("thr_4g").contains("-,"), F.lit(False))).select("source_file", "line_no").distinct(),
        ["source_file", "line_no"],
        "left_semi",
    ).collect():
        if r["thr_kbps"] is not None and r["thr_kbps"] > 0:
            values[r["tech"]].append(r["thr_kbps"])
    for g, vs in values.items():
        vs.sort()
        for q in (0.5, 0.9, 0.99):
            exact = vs[max(0, math.ceil(q * len(vs)) - 1)]
            assert abs(got[(g, q)] - exact) <= 0.02 * abs(exact), (g, q)


def test_backfill_day_equals_audit_of_that_day(spark, odd):
    t = load_audit_tables(spark, odd)
    by_day = audit.audit_by_day(t).collect()
    days = sorted({r["day"] for r in by_day})
    assert days
    for day in days:
        con = duck(odd)
        con.sql("DROP VIEW kpi_hourly")
        con.sql(
            f"CREATE VIEW kpi_hourly AS SELECT * FROM '{odd}/kpi_hourly.parquet' "
            f"WHERE regexp_full_match(hour_key, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:00:00') "
            f"AND substr(hour_key, 1, 10) = '{day}'"
        )
        want = dict(con.sql(f"SELECT ord, result FROM ({DAILY_AUDIT_SUMMARY_SQL})").fetchall())
        got = {r["ord"]: r["result"] for r in by_day if r["day"] == day}
        assert got == want, day
    one = AuditTables(
        t.kpi_hourly.where(day_of() == days[0]), t.site_register, t.deactivated_entities, t.unsync_matrix, t.catalogue
    )
    assert {r["ord"]: r["result"] for r in audit.daily_kpi_audit(one).collect()} == {
        r["ord"]: r["result"] for r in by_day if r["day"] == days[0]
    }


def test_backfill_rerun_replaces_only_its_day(spark, odd):
    t = load_audit_tables(spark, odd)
    out = tempfile.mkdtemp(prefix="backfill-")
    path = write_audit_by_day(spark, t, out)
    before = spark.read.parquet(path).collect()
    days = sorted({r["day"] for r in before})
    write_audit_by_day(spark, t, out, days=[days[0]])
    after = spark.read.parquet(path).collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))
    assert len(os.listdir(path)) >= len(days)
