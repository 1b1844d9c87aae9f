"""Quarantine, restatement and controller outages on rows stated here, all made up for these tests."""

from datetime import datetime, timezone

import pytest

from kpisentry.config import DEFAULT_CATALOGUE, KPI_COLUMNS
from kpisentry.operators.controllers import controller_outages
from kpisentry.plans.audit import AuditTables, final_findings
from kpisentry.plans.restatement import findings_restatement
from kpisentry.sources.exports import write_kpi_exports, write_quarantine
from kpisentry.streaming.landing import LANDING_SCHEMA

HEALTHY = dict.fromkeys(KPI_COLUMNS, "50")
DOWN_2G = HEALTHY | {"thr_2g": "0", "payload_2g": None, "avail_2g": "0"}


@pytest.fixture
def landed(spark):
    def make(rows):
        filled = [{"source_file": "f", "line_no": n, "received_at": datetime(2023, 5, 1, 3, tzinfo=timezone.utc)} | r for n, r in enumerate(rows)]
        return spark.createDataFrame([tuple(r.get(c) for c in LANDING_SCHEMA.names) for r in filled], LANDING_SCHEMA)

    return make


@pytest.fixture
def audited(spark):
    def make(exports, sites):
        register = spark.createDataFrame(
            [(s, "2020-01-01") for s in sites], "site_id string, soac_2g string"
        ).selectExpr("*", *[f"cast(null as string) as soac_{b}" for b in ("u2100", "u900", "l1800", "l2600", "l900")])
        entities = spark.createDataFrame([], "entity_id long, entity_name string")
        flags = spark.createDataFrame([], "site_id string, hour_key string, unsync_flag double")
        return AuditTables(exports, register, entities, None, DEFAULT_CATALOGUE, flags)

    return make


def test_restatement_follows_late_corrections(landed, audited):
    late = datetime(2023, 5, 2, 6, 0, 1, tzinfo=timezone.utc)
    in_time = datetime(2023, 5, 2, 6, tzinfo=timezone.utc)
    a, b, c, d = ({"site": f"A000{i}", "hour_key": "2023-05-01 01:00:00"} for i in range(4))
    rows = [a | DOWN_2G, a | HEALTHY | {"received_at": late}]  # resolved
    rows += [b | HEALTHY, b | DOWN_2G | {"received_at": late}]  # added
    rows += [c | DOWN_2G, c | DOWN_2G | {"received_at": late}]  # stays
    rows += [d | HEALTHY, d | DOWN_2G | {"received_at": in_time}]  # corrected before the report
    rows += [{"site": "A0000", "hour_key": "2023-05-02 01:00:00"} | HEALTHY, {"site": "A0000", "hour_key": "2023-02-30 01:00:00"} | DOWN_2G]
    tables = audited(landed(rows), ["A0000", "A0001", "A0002", "A0003"])
    found = {tuple(r)[:3]: tuple(r)[3:] for r in findings_restatement(tables).collect()}
    assert len(found) == 24 and found.pop(("2023-05-01", 2, "all_down")) == (3, 1, 1, 3)
    assert set(found.values()) == {(0, 0, 0, 0)}


def test_sites_down_on_one_controller(landed, audited):
    hour = "2023-05-01 01:00:00"
    named = [("BSC-0001_A0001", DOWN_2G), ("BSC-0001_A0002", DOWN_2G), ("BSC-0001_A0003", HEALTHY), ("BSC-0002_A0004", DOWN_2G)]
    rows = [{"site": s, "hour_key": hour} | k for s, k in named]
    # A0002 also hangs on the second controller; A0005 is down without one, A0006 is not registered.
    rows += [{"site": "BSC-0002-A0002", "hour_key": "2023-05-01 02:00:00"} | HEALTHY, {"site": "A0005", "hour_key": hour} | DOWN_2G]
    rows += [{"site": "BSC-0001_A0006", "hour_key": hour} | DOWN_2G, {"site": None, "hour_key": hour} | DOWN_2G]
    tables = audited(landed(rows), ["A0001", "A0002", "A0003", "A0004", "A0005"])
    found = controller_outages(tables.exports, final_findings(tables), tables.site_register)
    assert {tuple(r) for r in found.collect()} == {("BSC-0001", 2, hour, 2, 3, 2 / 3), ("BSC-0002", 2, hour, 2, 2, 1.0)}


def test_every_line_is_clean_or_quarantined(spark, landed, tmp_path):
    good = {"site": "A0001", "hour_key": "2023-05-01 01:00:00"} | HEALTHY
    bad = {
        1: (good | {"thr_4g": "-,123"}, ["malformed_4g", "junk_kpi"]),
        2: (good | {"hour_key": "2023-05-01 24:00:00"}, ["bad_hour"]),
        3: (good | {"hour_key": None, "site": "lab-17"}, ["bad_hour", "no_site_id"]),
        4: (good | {"avail_3g": "ERR", "site": None}, ["no_site_id", "junk_kpi"]),
    }
    missing = good | {"thr_2g": "N/A", "payload_2g": "", "avail_2g": "-1"}
    lines = landed([good, *[row for row, _ in bad.values()], missing, good | {"line_no": 0}])
    assert write_quarantine(lines, str(tmp_path / "lines")) == {"clean": 2, "quarantined": 4}
    split = {r.line_no: r for r in spark.read.parquet(str(tmp_path / "lines")).selectExpr("*", "clean = 'true' as good").collect()}
    assert {n: r.reasons for n, r in split.items() if not r.good} == {n: reasons for n, (_, reasons) in bad.items()}
    assert {n for n, r in split.items() if r.good} == {0, 5}

    assert write_kpi_exports(spark, lines, str(tmp_path / "typed")) == {"malformed_dropped": 1, "rows_read": 7}
    assert spark.read.parquet(str(tmp_path / "typed" / "report")).first().malformed_dropped == 1
    assert spark.read.parquet(str(tmp_path / "typed" / "rows")).count() == 6
