"""Streaming jobs: the landing table is split by arrival into files, streamed
in two runs (a stop and a restart on the same checkpoint), and the final
result is compared with the reference SQL over the whole table."""

import os
import tempfile
from datetime import datetime, timedelta, timezone

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from kpisentry.plans.audit import load_audit_tables
from kpisentry.streaming import streaming_sql as sq
from kpisentry.streaming.coverage import current_coverage, open_pairs, start_coverage_stream
from kpisentry.streaming.counters import (
    current_alerts,
    current_down_counts,
    start_down_counts_stream,
    start_late_file_stream,
)
from kpisentry.streaming.findings import start_findings_stream
from kpisentry.streaming.ingest import TYPED_COLUMNS, ingested_files, read_typed_table, start_ingest_stream
from kpisentry.streaming.landing import read_landing_stream, read_or_empty
from kpisentry.plans.audit import FINDINGS_SCHEMA
from tests.conftest import assert_same_rows, duck

N_FILES = 5


@pytest.fixture(scope="module")
def landing(odd):
    """Five landing files of the odd table, in arrival order."""
    table = pq.read_table(f"{odd}/kpi_hourly.parquet")
    order = pc.sort_indices(table, sort_keys=[("received_at", "ascending")])
    table = table.take(order)
    root = tempfile.mkdtemp(prefix="landing-")
    step = (table.num_rows + N_FILES - 1) // N_FILES
    paths = []
    for i in range(N_FILES):
        path = os.path.join(root, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return root, paths


def _run_twice(spark, landing, start, tag):
    """Stream the first files, stop, then add the rest and restart."""
    root, paths = landing
    base = tempfile.mkdtemp(prefix=f"{tag}-")
    land = os.path.join(base, "land")
    os.makedirs(land)
    out, ck = os.path.join(base, "out"), os.path.join(base, "ck")
    for i, p in enumerate(paths):
        os.link(p, os.path.join(land, os.path.basename(p)))
        os.utime(os.path.join(land, os.path.basename(p)), (1_700_000_000 + i, 1_700_000_000 + i))
        if i == 1 or i == len(paths) - 1:
            stream = read_landing_stream(spark, land, "*.parquet", max_files_per_trigger=1)
            start(stream, out, ck).awaitTermination()
    return out


def test_streaming_findings_equal_batch(spark, odd, landing):
    lookups = load_audit_tables(spark, odd)
    out = _run_twice(
        spark, landing, lambda s, o, c: start_findings_stream(spark, s, lookups, o, c), "findings"
    )
    df = read_or_empty(spark, out, FINDINGS_SCHEMA)
    assert_same_rows(df, duck(odd), sq.STREAMING_KPI_FINDINGS_SQL)


def test_streaming_down_counts(spark, odd, landing):
    out = _run_twice(spark, landing, start_down_counts_stream, "down")
    assert_same_rows(current_down_counts(spark, out), duck(odd), sq.STREAMING_DOWN_SITE_COUNTS_SQL)


def test_streaming_coverage(spark, odd, landing):
    out = _run_twice(spark, landing, start_coverage_stream, "coverage")
    full = current_coverage(spark, out)
    assert_same_rows(full.select("hour_key", "n_sites", "thin"), duck(odd), sq.STREAMING_SITE_COVERAGE_SQL)
    # An hour is final once its deadline (hour end + 6 h) lies before the
    # latest arrival seen.
    latest = duck(odd).sql("SELECT max(received_at) FROM kpi_hourly").fetchall()[0][0]
    for r in full.collect():
        start = datetime.strptime(r["hour_key"], "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
        assert r["final"] == (start + timedelta(hours=7) < latest), r["hour_key"]
    # Finished hours have left the state.
    kept = {r.hour_key for r in open_pairs(spark, out).select("hour_key").distinct().collect()}
    assert kept == {r["hour_key"] for r in full.collect() if not r["final"]}
    assert len(full.collect()) > len(kept)


def test_late_file_alerts_once(spark, odd, landing):
    out = _run_twice(spark, landing, start_late_file_stream, "late")
    df = current_alerts(spark, out)
    assert_same_rows(df, duck(odd), sq.LATE_FILE_ALERTS_SQL)


def test_incremental_ingest_each_line_once(spark, odd, landing):
    out = _run_twice(spark, landing, start_ingest_stream, "ingest")
    df = read_typed_table(spark, out).select(*TYPED_COLUMNS[:15])
    assert_same_rows(df, duck(odd), sq.INCREMENTAL_EXPORT_INGEST_SQL)
    record = ingested_files(spark, out)
    names = {r.source_file for r in record.select("source_file").distinct().collect()}
    assert names == {r[0] for r in duck(odd).sql("SELECT DISTINCT source_file FROM kpi_hourly").fetchall()}
