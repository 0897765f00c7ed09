"""Streaming chart ingestion jobs over the landed chart feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewcube.session import scratch_path
from viewcube.streaming import ingest


FEED_GLOB = "chart_feed*.parquet"


def _schema(spark: SparkSession, base_dir: str):
    return spark.read.parquet(f"{base_dir.rstrip('/')}/chart_feed.parquet").schema


def stream_chart_ingest(spark: SparkSession, base_dir: str, table: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Stream the landed chart feed into the conformed chart table and
    return the table. Without explicit paths a fresh table and checkpoint
    are made under the session's shared checkpoint folder."""
    root = None if table and checkpoint else scratch_path(spark, "stream_chart_ingest")
    table = table or f"{root}/table"
    checkpoint = checkpoint or f"{root}/checkpoint"
    ingest.ingest_charts(spark, base_dir, _schema(spark, base_dir), table, checkpoint, file_glob=FEED_GLOB)
    return ingest.read_ingested_charts(spark, table, _schema(spark, base_dir))


def stream_chart_dedup(spark: SparkSession, base_dir: str, table: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Stream the landed chart feed into the deduplicated chart table
    (best record per key) and return the table."""
    root = None if table and checkpoint else scratch_path(spark, "stream_chart_dedup")
    table = table or f"{root}/table"
    checkpoint = checkpoint or f"{root}/checkpoint"
    ingest.upsert_best_charts(spark, base_dir, _schema(spark, base_dir), table, checkpoint,
                              file_glob=FEED_GLOB)
    return ingest.read_best_charts(spark, table)
