"""Season allocation jobs over show totals and season-count lookups."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcube.operators import seasons as se
from viewcube.sources import payloads as pl
from viewcube.sources import sinks
from viewcube.sources.tables import read_table

DEFAULT_RUN_TS = _dt.datetime(2026, 1, 15, 0, 0, 0)


def _counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return (
        se.latest_positive_counts(read_table(spark, base_dir, "season_lookup"), "tmdb_id", "number_of_seasons")
    )


def _api_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = pl.flatten_season_counts(read_table(spark, base_dir, "api_payloads"))
    counts = counts.filter(F.col("tmdb_id").isNotNull() & F.col("seasons").isNotNull())
    return (
        counts.groupBy(F.col("tmdb_id").alias("_lk_key")).agg(F.max_by("seasons", "seq").alias("_lk_n"))
    )


def classify_season_need(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label every show-total row: movie, split show, show needing a split, other."""
    return se.classify_season_need(read_table(spark, base_dir, "show_totals"))


def allocate_show_seasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Show totals split into seasons with 0.8 decay weights."""
    return se.allocate_seasons(spark, read_table(spark, base_dir, "show_totals"), _counts(spark, base_dir), 0.80)


def allocate_show_seasons_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lenient split at rate 0.85 with counts from stored API responses."""
    return se.allocate_seasons(spark, read_table(spark, base_dir, "show_totals"), _api_counts(spark, base_dir),
                               0.85, lenient=True)


def season_allocation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row summary of the season allocation."""
    return se.allocation_summary(read_table(spark, base_dir, "show_totals"), _counts(spark, base_dir))


def season_split_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the seasons of every split show add up to the show, per measure."""
    return se.reconcile_seasons(read_table(spark, base_dir, "show_totals"), allocate_show_seasons(spark, base_dir))


def top_multi_season_titles(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The k multi-season shows with the largest single-season views."""
    return se.top_multi_season_titles(allocate_show_seasons(spark, base_dir), k)


def lineage_stamp(spark: SparkSession, base_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Season rows with origin, version, run time and row hash."""
    stamped = se.stamp_lineage(allocate_show_seasons(spark, base_dir), "season_split", "v1", run_ts)
    return stamped.select("title_uid", "total_views", "origin", "version", "run_ts", "row_hash")


def run_season_allocation(spark: SparkSession, base_dir: str, out_dir: str, run_ts=DEFAULT_RUN_TS) -> str:
    """Write the stamped season table as Parquet and CSV, and the summary as JSON."""
    table = f"{out_dir}/seasons"
    stamped = se.stamp_lineage(allocate_show_seasons(spark, base_dir), "season_split", "v1", run_ts)
    sinks.write_parquet(stamped, table)
    sinks.write_csv(spark.read.parquet(table), f"{out_dir}/seasons_csv")
    sinks.write_json_report(season_allocation_summary(spark, base_dir), f"{out_dir}/summary")
    return out_dir
