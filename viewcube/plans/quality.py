"""Data-quality jobs over the catalogue and the chart feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewcube.operators import quality
from viewcube.sources import sinks
from viewcube.sources.tables import read_table, scan_latest_snapshot


def catalog_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Required columns, duplicate keys and shape of the catalogue."""
    return quality.catalog_integrity(read_table(spark, base_dir, "title_master"))


def run_catalog_integrity(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write the integrity report as JSON."""
    return sinks.write_json_report(catalog_integrity(spark, base_dir), out_dir)


def null_profile(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Null rate of every catalogue column."""
    return quality.null_profile(read_table(spark, base_dir, "title_master"), threshold)


def key_convention_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uid uniqueness and the season-marker convention of the catalogue."""
    return quality.key_convention_check(read_table(spark, base_dir, "title_master"))


def table_fingerprint(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and order-independent checksum of the chart feed."""
    return quality.table_fingerprint(read_table(spark, base_dir, "chart_feed"))


def latest_catalog_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalogue snapshot with the newest modification time in the folder."""
    return scan_latest_snapshot(spark, base_dir, "title_master*.parquet")
