"""Jobs over chart observations: API payloads, pages and the chart feed."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcube.functions.text import blank_to_null, canonical_country, canonical_platform
from viewcube.operators import charts as ch
from viewcube.sources import pages as pg
from viewcube.sources import payloads as pl
from viewcube.sources import sinks, versions
from viewcube.session import scratch_path
from viewcube.sources.tables import read_table, scan_csv, split_rejected

# Default run time stamped on conformed rows when a caller gives none.
DEFAULT_RUN_TS = _dt.datetime(2026, 1, 15, 0, 0, 0)

GAP_START = _dt.date(2025, 10, 1)
GAP_END = _dt.date(2025, 12, 31)
GAP_COUNTRIES = ["US", "GB", "DE", "JP", "BR"]
GAP_PLATFORMS = ["netflix", "hulu", "disney_plus", "max", "prime_video"]
GAP_TYPES = ["movie", "tv_show"]


def _payloads(spark, base_dir):
    return read_table(spark, base_dir, "api_payloads")


def _pages(spark, base_dir):
    return read_table(spark, base_dir, "chart_html")


# ------------------------------------------------------------- API payloads

def api_title_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per title item of stored title-list responses."""
    return pl.flatten_titles(_payloads(spark, base_dir)).drop("item_pos")


def api_daily_charts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily top-10 chart rows from stored API responses."""
    return pl.flatten_daily_charts(_payloads(spark, base_dir))


def api_top_chart_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart rows of stored top-chart responses under our platform names."""
    return pl.flatten_top_charts(read_table(spark, base_dir, "top_chart_responses"), read_table(spark, base_dir, "platform_aliases"))


def api_rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Period-ranking rows from stored API responses."""
    return pl.flatten_rankings(_payloads(spark, base_dir))


def ranking_collection_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary row over all stored period-ranking rows."""
    return pl.ranking_collection_summary(pl.flatten_rankings(_payloads(spark, base_dir)))


def api_platform_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Platform directory from company responses, one platform family excluded."""
    return pl.flatten_platforms(_payloads(spark, base_dir), ["netflix"])


def api_country_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Target-country directory from country responses."""
    return pl.flatten_countries(_payloads(spark, base_dir))


def api_season_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Season count per stored season response."""
    return pl.flatten_season_counts(_payloads(spark, base_dir))


def title_collection_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, movies, shows and id coverage of the stored title records."""
    return pl.title_collection_summary(pl.flatten_titles(_payloads(spark, base_dir)))


def title_detail_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current detail record per title id from all stored title responses."""
    cur = pl.current_title_details(pl.flatten_titles(_payloads(spark, base_dir)))
    return cur.select("title_id", "seq", "title", "content_type", "imdb_id", "tmdb_id", "premiere", "length")


def merge_title_details(spark: SparkSession, base_dir: str, table_path: str) -> str:
    """Merge newly stored title responses into the detail table at
    ``table_path`` (one row per title id, latest response wins).

    The merge is a union with the existing table followed by the same
    latest-record selection, so replaying a batch, or merging batches in any
    order, gives the same table. Readers see the old table until the new one is
    complete; ``versions.read_current`` reads it.
    """
    new = pl.flatten_titles(_payloads(spark, base_dir))
    old = versions.read_current(spark, table_path)
    rows = new if old is None else old.unionByName(new, allowMissingColumns=True)
    return versions.replace_table(pl.current_title_details(rows), table_path)


# -------------------------------------------------------------------- pages

def html_chart_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart rows of stored pages laid out as class-marked tables."""
    return pg.extract_chart_tables(_pages(spark, base_dir))


def html_chart_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card entries of stored pages where the table extraction finds nothing."""
    return pg.extract_chart_cards(_pages(spark, base_dir))


def html_generic_charts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Generic extraction trying row, card and rank-attribute layouts."""
    return pg.extract_chart_generic(_pages(spark, base_dir))


def html_rendered_charts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-10 rows of stored, already rendered chart pages."""
    return pg.extract_rendered_charts(_pages(spark, base_dir))


def html_most_watched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title links paired with their points, ranked by order, per page."""
    return pg.extract_most_watched(_pages(spark, base_dir), 100)


def html_title_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 20 title links of every stored page."""
    return pg.extract_title_links(_pages(spark, base_dir), 20)


def html_title_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """One detail record per stored title page."""
    return pg.extract_title_details(_pages(spark, base_dir))


# --------------------------------------------------------------- chart feed

def conformed_charts(spark: SparkSession, base_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Every chart-feed row as a typed canonical chart record."""
    return ch.conform_feed(read_table(spark, base_dir, "chart_feed"), run_ts)


def conform_chart_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return conformed_charts(spark, base_dir)


def run_conform_chart_feed(spark: SparkSession, base_dir: str, out_path: str, run_ts=DEFAULT_RUN_TS) -> str:
    """Write the conformed chart table partitioned by collection date."""
    return sinks.write_parquet(conformed_charts(spark, base_dir, run_ts), out_path, ["collection_date"])


def dedup_chart_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best conformed record per title, date, country and platform."""
    best = ch.dedup_best_record(conformed_charts(spark, base_dir))
    return best.select("title_id", "collection_date", "country", "platform", "points", "chart_rank", "imdb_id",
                       "tmdb_id", "title", "content_type", "source", "seq", "score")


def run_dedup_chart_observations(spark: SparkSession, base_dir: str, out_path: str) -> str:
    """Write the deduplicated chart table partitioned by collection date."""
    return sinks.write_parquet(dedup_chart_observations(spark, base_dir), out_path, ["collection_date"])


def first_seen_chart_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-arrived chart row per title, platform, country and content type."""
    first = ch.dedup_first_seen(conformed_charts(spark, base_dir))
    return first.select("title_id", "platform", "country", "content_type", "collection_date", "points",
                        "chart_rank", "seq")


def validate_chart_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors, warnings and coverage of the conformed chart table."""
    return ch.validate_charts(conformed_charts(spark, base_dir))


def chart_collection_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary row describing the conformed chart rows."""
    return ch.collection_summary(conformed_charts(spark, base_dir))


def chart_points_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarterly chart points per title, one column per target country."""
    return ch.points_by_country(ch.dedup_best_record(conformed_charts(spark, base_dir)))


def title_chart_careers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long and how well each title charted in each country."""
    return ch.title_careers(ch.dedup_best_record(conformed_charts(spark, base_dir)))


def chart_points_trend(spark: SparkSession, base_dir: str, threshold: float = 50.0) -> DataFrame:
    """Quarter-over-quarter change of chart points, sharp moves flagged."""
    return ch.points_trend(chart_points_by_country(spark, base_dir), threshold=threshold)


def merged_chart_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of each source that the merged chart table keeps or replaces."""
    keys = ["title_id", "collection_date", "country", "platform"]
    feed = conformed_charts(spark, base_dir).withColumn("score", ch.best_record_score()).select(*keys, "score", "source", F.lit(0).alias("origin"), "seq")

    def others(rows: DataFrame, day: str, source: str, origin: int, seq: Column) -> DataFrame:
        return rows.select(
            "title_id", F.col(day).alias("collection_date"), canonical_country(F.col("country")).alias("country"),
            canonical_platform(blank_to_null(F.col("platform"))).alias("platform"),
            (F.coalesce(F.col("points").cast("double"), F.lit(0.0)) / 1000.0 if "points" in rows.columns else F.lit(0.0)).alias("score"),
            F.lit(source).alias("source"), F.lit(origin).alias("origin"), seq.alias("seq"),
        )

    html, no_seq = _pages(spark, base_dir), F.lit(None).cast("long")
    api = others(api_daily_charts(spark, base_dir), "request_date", "api", 1, F.col("seq"))
    pages = [others(rows, "collection_date", "pages", 2, no_seq) for rows in (pg.extract_chart_tables(html), pg.extract_chart_cards(html))]
    return ch.source_accounting(ch.union_sources(feed, api, *pages))


def daily_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days, countries, platforms and types of the fourth quarter of 2025
    with no chart data."""
    return ch.daily_coverage_gaps(spark, conformed_charts(spark, base_dir), GAP_START, GAP_END, GAP_COUNTRIES,
                                  GAP_PLATFORMS, GAP_TYPES)


def weekly_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weeks, countries and platforms of the same range with no chart data."""
    return ch.weekly_coverage_gaps(spark, conformed_charts(spark, base_dir), GAP_START, GAP_END, GAP_COUNTRIES,
                                   GAP_PLATFORMS)


def pending_detail_lookups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart title ids that have no stored title record yet."""
    ids = read_table(spark, base_dir, "chart_feed").select(F.col("provider_title_id").alias("title_id"))
    return ch.pending_lookups(ids, pl.flatten_titles(_payloads(spark, base_dir)))


def enrich_chart_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart rows overlaid with their title's latest stored details."""
    details = pl.current_title_details(pl.flatten_titles(_payloads(spark, base_dir)))
    out = ch.enrich_with_details(conformed_charts(spark, base_dir), details)
    return out.select("seq", "title_id", "imdb_id", "tmdb_id", "title", "overview", "runtime_minutes",
                      "collection_date", "points")


def merged_chart_rows(spark: SparkSession, base_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Feed, API and page chart rows stacked, conformed and deduplicated."""
    feed = read_table(spark, base_dir, "chart_feed")
    api = ch.api_chart_rows(pl.flatten_daily_charts(_payloads(spark, base_dir)))
    html = _pages(spark, base_dir)
    pages = pg.extract_chart_tables(html).unionByName(pg.extract_chart_cards(html), allowMissingColumns=True)
    pages = ch.page_chart_rows(pages, 1 << 50)
    stacked = ch.union_sources(feed, api, pages)
    return ch.dedup_best_record(ch.conform_feed(stacked, run_ts))


def merge_chart_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole chart job as a DataFrame: stack, conform and deduplicate."""
    return merged_chart_rows(spark, base_dir)


def chart_csv_exchange(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Hand the conformed chart table over as CSV and return it as read back.

    Rows whose text no longer fits the schema would be missing, so equal counts
    and contents prove that a partner who reads the files sees the same table.
    """
    charts = conformed_charts(spark, base_dir)
    path = sinks.write_csv(charts, out_path or scratch_path(spark, "chart_csv"))
    return split_rejected(scan_csv(spark, path, charts.schema))[0]


def run_merge_chart_sources(spark: SparkSession, base_dir: str, out_dir: str, run_ts=DEFAULT_RUN_TS) -> str:
    """Write the merged chart table, a CSV copy and its validation report."""
    table = f"{out_dir}/charts"
    sinks.write_parquet(merged_chart_rows(spark, base_dir, run_ts), table, ["collection_date"])
    written = spark.read.parquet(table)
    sinks.write_csv(written, f"{out_dir}/charts_csv")
    sinks.write_json_report(ch.validate_charts(written), f"{out_dir}/validation")
    return out_dir
