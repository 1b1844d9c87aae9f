"""Written audit results: fixed schemas, readable when empty, replaced by a
rerun."""

import tempfile

from pyspark.sql import functions as F

from kpisentry.plans.audit import (
    AuditTables,
    OUTPUT_SCHEMAS,
    load_audit_tables,
    read_audit_output,
    run_audit,
)


def test_empty_input_writes_readable_results_with_17_zero_lines(spark, odd):
    t = load_audit_tables(spark, odd)
    empty = AuditTables(
        t.kpi_hourly.where(F.lit(False)), t.site_register, t.deactivated_entities, t.unsync_matrix, t.catalogue
    )
    out = tempfile.mkdtemp(prefix="audit-empty-")
    run_audit(spark, empty, out)
    for name, schema in OUTPUT_SCHEMAS.items():
        df = read_audit_output(spark, out, name)
        assert [f.name for f in df.schema.fields] == [c.split()[0] for c in schema.split(", ")]
    summary = read_audit_output(spark, out, "summary").collect()
    assert len(summary) == 17 and all(r["result"] == 0 for r in summary)
    assert read_audit_output(spark, out, "findings").count() == 0


def test_rerun_replaces_previous_output(spark, odd):
    t = load_audit_tables(spark, odd)
    out = tempfile.mkdtemp(prefix="audit-rerun-")
    run_audit(spark, t, out)
    full = read_audit_output(spark, out, "findings").count()
    one_region = AuditTables(
        t.kpi_hourly.where(F.col("region") == "R00N"), t.site_register, t.deactivated_entities, t.unsync_matrix, t.catalogue
    )
    run_audit(spark, one_region, out)
    rerun = read_audit_output(spark, out, "findings")
    assert 0 < rerun.count() < full
    assert rerun.where(~F.col("source_file").contains("R00N")).count() == 0
    total = {r["ord"]: r["result"] for r in read_audit_output(spark, out, "summary").collect()}[1]
    assert total == t.exports.where(F.col("region") == "R00N").count()
