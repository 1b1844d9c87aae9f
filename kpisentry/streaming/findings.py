"""Continuous audit: final findings of export rows as they land.

The same operators as the batch audit run on the stream: the checks are
stateless, and the three exclusions are stream-static joins against the
lookups. A Parquet file sink with a checkpoint gives exactly-once output, so
a restart neither loses nor repeats findings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kpisentry.config import DEFAULT_CONFIG, AuditConfig
from kpisentry.plans.audit import AuditTables, final_findings


def streaming_findings(stream: DataFrame, lookups: AuditTables, config: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Final findings of a stream of export lines (a streaming DataFrame)."""
    t = AuditTables(
        kpi_hourly=stream,
        site_register=lookups.site_register,
        deactivated_entities=lookups.deactivated_entities,
        unsync_matrix=lookups.unsync_matrix,
        catalogue=lookups.catalogue,
    )
    return final_findings(t, config=config)


def start_findings_stream(
    spark: SparkSession,
    stream: DataFrame,
    lookups: AuditTables,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    config: AuditConfig = DEFAULT_CONFIG,
) -> StreamingQuery:
    """Append final findings to a Parquet table as rows arrive."""
    writer = (
        streaming_findings(stream, lookups, config)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
