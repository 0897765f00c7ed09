"""Chart observations: conform, deduplicate, summarise and find gaps.

Raw chart rows (all text) become typed canonical records with one
projection. Deduplication keeps the best record per chart key with a
``row_number`` window; Spark plans it with a partial ``WindowGroupLimit``
before the shuffle, so repeated rows are dropped map-side.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewcube.functions.text import (
    blank_to_null,
    canonical_country,
    canonical_platform,
    format_imdb_id,
    parse_flexible_date,
    plain_number,
    quarter_label,
    strip,
)

CHART_KEYS = ["title_id", "collection_date", "country", "platform"]

CONFORMED_COLUMNS = [
    "title_id", "points", "chart_rank", "imdb_id", "tmdb_id", "title", "premiere_date", "overview",
    "runtime_minutes", "budget", "revenue", "production_country", "max_seasons", "collection_date",
    "country", "platform", "content_type", "source", "ingestion_timestamp", "seq",
]

# Countries of the quarterly points pivot, in column order.
PIVOT_COUNTRIES = ["US", "GB", "DE", "FR", "BR", "IN", "JP", "KR", "MX", "CA"]


def _ts(run_ts) -> Column:
    if isinstance(run_ts, Column):
        return run_ts
    if run_ts is None:
        return F.lit(None).cast("timestamp")
    return F.lit(run_ts).cast("timestamp")


def conform_feed(raw: DataFrame, run_ts=None) -> DataFrame:
    """Typed canonical chart record of every raw chart-feed row.

    Numbers must be plain decimals after stripping (else null); dates are
    parsed leniently; countries become upper-case codes (slugs included);
    platforms become canonical keys. Nothing here can fail the job: every
    conversion is a ``try_`` cast or a guarded expression.
    """
    def col(name):
        return F.col(name) if name in raw.columns else F.lit(None).cast("string")

    platform_raw = F.coalesce(blank_to_null(col("platform_name")), blank_to_null(col("platform_slug")))
    return raw.select(
        col("provider_title_id").alias("title_id"),
        plain_number(col("points")).alias("points"),
        plain_number(col("rank")).try_cast("int").alias("chart_rank"),
        format_imdb_id(col("imdb_ref")).alias("imdb_id"),
        plain_number(col("tmdb_ref")).try_cast("bigint").alias("tmdb_id"),
        col("title").alias("title"),
        parse_flexible_date(col("premiere")).alias("premiere_date"),
        col("description").alias("overview"),
        plain_number(col("length")).try_cast("int").alias("runtime_minutes"),
        plain_number(col("budget")).alias("budget"),
        plain_number(col("box_office")).alias("revenue"),
        col("countries").alias("production_country"),
        plain_number(col("seasons")).try_cast("int").alias("max_seasons"),
        F.try_to_date(strip(col("collection_date").cast("string")), "yyyy-MM-dd").alias("collection_date"),
        canonical_country(col("country_code")).alias("country"),
        canonical_platform(platform_raw).alias("platform"),
        blank_to_null(col("content_type")).alias("content_type"),
        col("source").alias("source"),
        _ts(run_ts).alias("ingestion_timestamp"),
        col("seq").cast("bigint").alias("seq"),
    )


def best_record_score() -> Column:
    """10 with an IMDb id, plus 5 with a TMDB id, plus points / 1000."""
    return (
        F.when(F.col("imdb_id").isNotNull(), F.lit(10.0)).otherwise(F.lit(0.0))
        + F.when(F.col("tmdb_id").isNotNull(), F.lit(5.0)).otherwise(F.lit(0.0))
        + F.coalesce(F.col("points"), F.lit(0.0)) / F.lit(1000.0)
    )


def dedup_best_record(charts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per chart key with the highest score, ties by lowest seq, then
    by source where rows of several sources are stacked.

    Null keys group together. The result does not depend on row order or
    partitioning, and running it twice changes nothing.
    """
    keys = keys or CHART_KEYS
    scored = charts.withColumn("score", best_record_score())
    ties = ["seq", "source"] if "source" in charts.columns else ["seq"]
    w = Window.partitionBy(*keys).orderBy(F.desc("score"), *ties)
    return scored.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def dedup_first_seen(charts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The first-arrived row (lowest seq) per title, platform, country and
    content type; rows equal in seq are copies, so any of them will do."""
    keys = keys or ["title_id", "platform", "country", "content_type"]
    w = Window.partitionBy(*keys).orderBy(F.asc("seq"))
    return charts.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def validate_charts(charts: DataFrame) -> DataFrame:
    """One summary row of errors (missing id, points or rank) and coverage."""
    out = charts.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("title_id").isNull()).alias("missing_title_id"),
        F.count_if(F.col("points").isNull()).alias("missing_points"),
        F.count_if(F.col("chart_rank").isNull()).alias("missing_rank"),
        F.count_distinct("title_id").alias("distinct_titles"),
        F.count_distinct("country").alias("distinct_countries"),
        F.count_distinct("platform").alias("distinct_platforms"),
        F.count("imdb_id").alias("with_imdb"),
        F.count("tmdb_id").alias("with_tmdb"),
        F.min("collection_date").alias("first_date"),
        F.max("collection_date").alias("last_date"),
    )
    valid = (F.col("missing_title_id") == 0) & (F.col("missing_points") == 0) & (F.col("missing_rank") == 0)
    return out.select(
        "rows", "missing_title_id", "missing_points", "missing_rank", valid.alias("is_valid"),
        "distinct_titles", "distinct_countries", "distinct_platforms", "with_imdb", "with_tmdb",
        "first_date", "last_date",
    )


def collection_summary(charts: DataFrame) -> DataFrame:
    """Rows, distinct titles, platforms and countries, movies, shows and the
    date range of a set of chart rows."""
    return charts.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("title_id").alias("titles"),
        F.count_distinct("platform").alias("platforms"),
        F.count_distinct("country").alias("countries"),
        F.count_if(F.col("content_type") == "movie").alias("movies"),
        F.count_if(F.col("content_type") == "tv_show").alias("shows"),
        F.min("collection_date").alias("earliest"),
        F.max("collection_date").alias("latest"),
    )


def points_by_country(charts: DataFrame, countries: list[str] | None = None) -> DataFrame:
    """Quarterly points per title, one column per country.

    Conditional sums in a single aggregate: a country with no rows in the
    group gives null, null points count as 0, and rows of other countries
    still create their group.
    """
    countries = countries or PIVOT_COUNTRIES
    rows = charts.filter(
        F.col("title_id").isNotNull() & F.col("title").isNotNull() & F.col("collection_date").isNotNull()
    ).withColumn("quarter", quarter_label(F.col("collection_date")))
    pts = F.coalesce(F.col("points"), F.lit(0.0))
    aggs = [F.sum(F.when(F.col("country") == c, pts)).alias(c) for c in countries]
    return rows.groupBy("title_id", "title", "quarter").agg(*aggs)


def title_careers(best: DataFrame) -> DataFrame:
    """Days, dates, platforms, best rank, points and longest run of each title and country.

    ``best`` holds one row per title, date, country and platform. Rows are
    summed per day first. In a run of consecutive days, date minus position is
    constant, so runs are groups. A task sorts the days of one title and country,
    however many rows the title has.
    """
    keys = ["title_id", "country"]
    rank = F.when(F.col("chart_rank") > 0, F.col("chart_rank"))
    days = best.where("title_id is not null and collection_date is not null").groupBy(*keys, "collection_date").agg(
        F.collect_set("platform").alias("platforms"), F.min(rank).alias("best_rank"), F.sum(F.coalesce("points", F.lit(0.0))).alias("points")
    )
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("collection_date"))
    runs = days.withColumn("run", F.unix_date("collection_date") - place).groupBy(*keys, "run").agg(
        F.count("*").alias("days"), F.min("collection_date").alias("first_date"), F.max("collection_date").alias("last_date"),
        F.flatten(F.collect_set("platforms")).alias("platforms"), F.min("best_rank").alias("best_rank"), F.sum("points").alias("points"),
    )
    return runs.groupBy(*keys).agg(
        F.sum("days").alias("days_charted"), F.max("days").alias("longest_run"), F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"), F.size(F.array_distinct(F.flatten(F.collect_set("platforms")))).cast("long").alias("platforms"),
        F.min("best_rank").alias("best_rank"), F.sum("points").alias("total_points"),
    )


def points_trend(points: DataFrame, countries: list[str] | None = None, threshold: float = 50.0) -> DataFrame:
    """Change of quarterly points per title and country, from ``points_by_country`` rows.

    A title that left the chart falls to 0 in the next quarter, if that quarter
    has any rows. Each value therefore counts twice: as the points of its
    quarter and as the previous points of the next one.
    """
    countries = countries or PIVOT_COUNTRIES
    keys = ["title_id", "title", "country"]
    number = F.substring("quarter", 4, 4).cast("int") * 4 + F.substring("quarter", 2, 1).cast("int") - 1
    covered = points.select("quarter", number.alias("q")).distinct()
    earlier = covered.select((F.col("q") + 1).alias("q"), F.lit(True).alias("_compared"))
    values = points.select("title_id", "title", number.alias("_at"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("country"), F.col(c).alias("_value")) for c in countries
    ]))).where("_value is not null")
    none = F.lit(None).cast("double")
    both = F.array(
        F.struct(F.col("_at").alias("q"), F.col("_value").alias("points"), none.alias("previous")),
        F.struct((F.col("_at") + 1).alias("q"), none.alias("points"), F.col("_value").alias("previous")),
    )
    quarters = values.select(*keys, F.inline(both)).groupBy(*keys, "q").agg(F.max("points").alias("points"), F.max("previous").alias("previous"))
    rows = quarters.join(covered, "q").join(earlier, "q", "left").select(
        *keys, "quarter", F.coalesce("points", F.lit(0.0)).alias("points"), F.when(F.col("_compared"), F.coalesce("previous", F.lit(0.0))).alias("previous")
    )
    change, pct = F.col("change"), F.col("change_pct")
    rows = rows.withColumn("change", F.col("points") - F.col("previous"))
    rows = rows.withColumn("change_pct", F.when(F.col("previous") > 0, 100.0 * change / F.col("previous")))
    flag = (
        F.when(F.col("previous").isNull(), None).when((change > 0) & (pct.isNull() | (pct >= threshold)), "rise")
        .when(pct <= -threshold, "fall").otherwise("steady")
    )
    return rows.withColumn("flag", flag)


def source_accounting(stacked: DataFrame) -> DataFrame:
    """How many rows of each ``source`` are kept when the best record of every chart key is.

    ``stacked`` has the chart keys, ``score``, ``source``, and ``origin`` and
    ``seq`` to break ties. Rows are counted per key and source first, which
    leaves a few rows per key to choose from.
    """
    best = F.min(F.struct((-F.col("score")).alias("score"), "origin", "seq")).alias("best")
    per_source = stacked.groupBy(*CHART_KEYS, "source").agg(F.count("*").alias("n"), best)
    keys = per_source.groupBy(*CHART_KEYS).agg(
        F.min(F.struct("best", "source"))["source"].alias("winner"), F.collect_list(F.struct("source", "n")).alias("sources")
    )
    rows = keys.select("winner", F.inline("sources"))
    return rows.groupBy("source").agg(
        F.sum("n").alias("rows_in"), F.count_if(F.col("source").eqNullSafe(F.col("winner"))).alias("rows_kept")
    ).withColumn("rows_replaced", F.col("rows_in") - F.col("rows_kept"))


def _grid(spark: SparkSession, start, end, step_days: int, dims: dict[str, list[str]], day_col: str) -> DataFrame:
    """Parameter grid: every date of the range times every dimension value,
    built by exploding literal arrays (its size is fixed by the parameters)."""
    df = spark.range(1).select(
        F.explode(F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"),
                             F.expr(f"INTERVAL {step_days} DAYS"))).alias(day_col)
    )
    for name, values in dims.items():
        df = df.withColumn(name, F.explode(F.array(*[F.lit(v) for v in values])))
    return df


def daily_coverage_gaps(spark: SparkSession, charts: DataFrame, start, end, countries: list[str],
                        platforms: list[str], types: list[str]) -> DataFrame:
    """Every day, country, platform and content type of the grid with no
    chart row. The fact side is reduced to distinct keys inside the grid
    before the anti join, so the join never sees more rows than the grid."""
    grid = _grid(spark, start, end, 1, {"country": countries, "platform": platforms, "content_type": types}, "day")
    seen = (
        charts.filter(
            F.col("collection_date").between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))
            & F.col("country").isin(*countries) & F.col("platform").isin(*platforms)
            & F.col("content_type").isin(*types)
        )
        .select(F.col("collection_date").alias("day"), "country", "platform", "content_type")
        .distinct()
    )
    return grid.join(seen, ["day", "country", "platform", "content_type"], "left_anti")


def weekly_coverage_gaps(spark: SparkSession, charts: DataFrame, start, end, countries: list[str],
                         platforms: list[str]) -> DataFrame:
    """Every week (Monday start), country and platform with no chart row."""
    first = _dt.date.fromisoformat(str(start))
    monday = first - _dt.timedelta(days=first.weekday())
    grid = _grid(spark, monday, end, 7, {"country": countries, "platform": platforms}, "week_start")
    last_week_end = _dt.date.fromisoformat(str(end)) + _dt.timedelta(days=6)
    seen = (
        charts.filter(
            F.col("collection_date").between(F.lit(str(monday)).cast("date"), F.lit(str(last_week_end)).cast("date"))
            & F.col("country").isin(*countries) & F.col("platform").isin(*platforms)
        )
        .select(F.date_trunc("week", F.col("collection_date")).cast("date").alias("week_start"), "country", "platform")
        .distinct()
    )
    return grid.join(seen, ["week_start", "country", "platform"], "left_anti")


def pending_lookups(chart_ids: DataFrame, known: DataFrame) -> DataFrame:
    """Distinct non-null title ids with no stored detail record yet."""
    ids = chart_ids.filter(F.col("title_id").isNotNull()).select("title_id").distinct()
    return ids.join(known.select("title_id").filter(F.col("title_id").isNotNull()).distinct(), "title_id",
                    "left_anti")


def enrich_with_details(charts: DataFrame, details: DataFrame) -> DataFrame:
    """Overlay one detail record per title onto chart rows of that title.

    Non-null detail ids, title and overview replace the chart's; the detail
    length replaces the runtime when above 0. One output row per chart row.
    A title holding many chart rows is a skewed join key; adaptive execution
    splits such partitions of the chart side.
    """
    d = details.select(
        F.col("title_id").alias("_d_id"),
        F.col("imdb_id").alias("_d_imdb"),
        F.col("tmdb_id").alias("_d_tmdb"),
        F.col("title").alias("_d_title"),
        F.col("description").alias("_d_overview"),
        F.when(F.col("length") > 0, F.col("length")).try_cast("int").alias("_d_runtime"),
    )
    j = charts.join(d, charts["title_id"] == d["_d_id"], "left")
    return j.select(
        *[c for c in charts.columns if c not in {"imdb_id", "tmdb_id", "title", "overview", "runtime_minutes"}],
        F.coalesce("_d_imdb", "imdb_id").alias("imdb_id"),
        F.coalesce("_d_tmdb", "tmdb_id").alias("tmdb_id"),
        F.coalesce("_d_title", "title").alias("title"),
        F.coalesce("_d_overview", "overview").alias("overview"),
        F.coalesce("_d_runtime", "runtime_minutes").alias("runtime_minutes"),
    )


def union_sources(*frames: DataFrame) -> DataFrame:
    """Stack sources by column name, null-filling absent columns and keeping
    duplicates. No sources is an error."""
    if not frames:
        raise ValueError("union_sources needs at least one frame")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def api_chart_rows(daily: DataFrame) -> DataFrame:
    """Daily API chart rows in the raw chart-feed shape, ready to conform."""
    return daily.select(
        F.col("title_id").alias("provider_title_id"),
        F.col("title"),
        F.col("points").cast("string").alias("points"),
        F.col("chart_rank").cast("string").alias("rank"),
        F.coalesce(F.col("date_from"), F.col("request_date")).cast("string").alias("collection_date"),
        F.col("country").alias("country_code"),
        F.col("platform").alias("platform_slug"),
        F.col("content_type"),
        F.lit("api").alias("source"),
        F.col("seq"),
    )


def page_chart_rows(pages_rows: DataFrame, seq_offset: int) -> DataFrame:
    """Chart rows extracted from pages in the raw chart-feed shape. Page rows
    carry no ingest position, so one is derived from url and rank above
    ``seq_offset`` to keep tie-breaking deterministic."""
    seq = F.lit(seq_offset) + F.abs(F.xxhash64("url", "chart_rank")) % F.lit(1 << 40)
    return pages_rows.select(
        F.col("title_id").alias("provider_title_id"),
        F.col("title"),
        F.col("points").cast("string").alias("points"),
        F.col("chart_rank").cast("string").alias("rank"),
        F.col("collection_date").cast("string").alias("collection_date"),
        F.col("country").alias("country_code"),
        F.col("platform").alias("platform_slug"),
        F.col("content_type"),
        F.lit("web").alias("source"),
        seq.alias("seq"),
    )
