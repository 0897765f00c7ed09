"""The closed-form viewership model.

Predicted views = base views x completion x geopolitical x experience x
platform factor x context adjustment x temporal decay. Context factors are
computed once per (region, date) on the small context table and joined to
titles afterwards, so per-title work is a single projection.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewcube.functions import factors as fx
from viewcube.functions.text import literal_map, normalize_genre, normalize_platform, quarter_title
from viewcube.operators.lookups import (
    affinity_value,
    availability_flag,
    lookup_genre_decay,
)

# Platforms scored in the per-platform event report.
EVENT_REPORT_PLATFORMS = [
    "netflix", "hulu", "disney_plus", "max", "peacock",
    "paramount_plus", "apple_tv_plus", "prime_video", "nbc_sports",
]

DEFAULT_RUNTIME_MIN = 90.0
BAND_MARGIN = 0.05


def _date(d) -> Column:
    if isinstance(d, (_dt.date, str)):
        return F.lit(str(d)).cast("date")
    return d


def context_adjustment(contexts: DataFrame) -> DataFrame:
    """Per region and date: weather, event, health and economic factors and
    their product ``adjustment``. Null signals take neutral defaults."""
    weather = fx.weather_factor("heating_degree_days", "cooling_degree_days", "precipitation_ratio",
                                "avg_daylight_hours")
    events = fx.event_factor("active_events")
    health = fx.health_factor("epidemic_severity", "quarantine_stringency", "flu_severity")
    economic = fx.economic_factor("cci_change", "unemployment_change", "inflation_rate")
    out = contexts.select(
        "region", "context_date",
        weather.alias("weather"), events.alias("events"), health.alias("health"), economic.alias("economic"),
    )
    return out.withColumn("adjustment", F.col("weather") * F.col("events") * F.col("health") * F.col("economic"))


def event_impact_by_platform(contexts: DataFrame, platforms: list[str] | None = None) -> DataFrame:
    """Event factor of every context for each platform, with the events'
    platform modifiers applied. The platform list is a literal array exploded
    per context row, so no join is needed."""
    plats = platforms or EVENT_REPORT_PLATFORMS
    return contexts.select(
        "region", "context_date", "active_events",
        F.explode(F.array(*[F.lit(p) for p in plats])).alias("platform"),
    ).select(
        "region", "context_date", "platform",
        fx.event_factor("active_events", F.col("platform")).alias("event_factor"),
    )


def title_decay_curve(titles: DataFrame, decay: DataFrame, as_of) -> DataFrame:
    """Temporal decay and half-life of every title at ``as_of``.

    weeks = days since premiere / 7 (negative for future premieres); a null
    premiere gives null weeks and decay 1.
    """
    t = titles.select("title_uid", normalize_genre(F.col("primary_genre")).alias("genre"), "premiere_date")
    t = lookup_genre_decay(t, decay, "genre")
    weeks = F.datediff(_date(as_of), F.col("premiere_date")) / F.lit(7.0)
    return t.select(
        "title_uid", "genre",
        weeks.alias("weeks"),
        F.when(F.col("premiere_date").isNull(), F.lit(1.0))
        .otherwise(fx.temporal_decay(weeks, "rate", "floor")).alias("decay"),
        fx.half_life_weeks("rate").alias("half_life_weeks"),
    )


def platform_factor(titles: DataFrame, availability: DataFrame, affinity: DataFrame,
                    region: str | Column = "US", keep: list[str] | None = None) -> DataFrame:
    """Platform multiplier of every title in one region.

    Unknown platforms give 1 before any availability test. A known platform
    missing from the region's availability list gives 0. Otherwise
    reach x 1.45 if exclusive x original boost if original x genre affinity.
    """
    region_col = F.lit(region) if isinstance(region, str) else region
    pk = normalize_platform(F.col("platform"))
    subs = F.try_element_at(literal_map(fx.PLATFORM_SUBSCRIBERS_M), pk)
    boost = F.try_element_at(literal_map(fx.PLATFORM_ORIGINAL_BOOST), pk)
    t = titles.withColumn("_pk", pk).withColumn("_subs", subs).withColumn("_boost", boost)
    t = availability_flag(t, availability, region_col, F.col("_pk"))
    t = affinity_value(t, affinity, normalize_genre(F.col("primary_genre")), F.col("_pk"), use_default=False)
    known = F.col("_subs").isNotNull()
    original = F.coalesce(F.col("is_original"), F.lit(False))
    value = (
        fx.platform_reach(F.col("_subs"))
        * fx.exclusivity_premium(F.col("is_exclusive"))
        * F.when(original, F.col("_boost")).otherwise(F.lit(1.0))
        * F.col("affinity")
    )
    factor = F.when(~known, F.lit(1.0)).when(~F.col("available"), F.lit(0.0)).otherwise(value)
    available = F.when(~known, F.lit(True)).otherwise(F.col("available"))
    cols = keep if keep is not None else []
    return t.select("title_uid", *cols, "platform", available.alias("available"), factor.alias("factor"))


def select_context(contexts: DataFrame, region: str | None, as_of) -> DataFrame:
    """Each region's context row with the latest date not after ``as_of``; of
    one region only if it is named."""
    wanted = F.col("region").isNotNull() if region is None else F.col("region") == region
    c = contexts.filter(wanted & (F.col("context_date") <= _date(as_of)))
    return c.groupBy("region").agg(F.max_by(F.struct(*c.columns), "context_date").alias("c")).select("c.*")


def context_factors(contexts: DataFrame) -> DataFrame:
    """The factors of the model that follow from a region's context alone."""
    adj = context_adjustment(contexts).join(
        contexts.select("region", "context_date", "geopolitical_risk_index", "four_k_share"),
        ["region", "context_date"],
    )
    return adj.select(
        "region", "context_date", "adjustment",
        fx.geopolitical_factor("geopolitical_risk_index").alias("geo"),
        fx.experience_factor("four_k_share").alias("experience"),
    )


def model_views(rows: DataFrame, decay: DataFrame, availability: DataFrame, affinity: DataFrame,
                keep: list[str] | None = None) -> DataFrame:
    """Apply the model to catalogue rows that carry ``base_views`` and the
    columns of ``context_factors``. Adds ``views``, ``factor`` and ``_decay``."""
    columns = ["base_views", "primary_genre", "premiere_date", "runtime_minutes", "region", "context_date",
               "adjustment", "geo", "experience", *(keep or [])]
    pf = platform_factor(rows, availability, affinity, F.col("region"), keep=columns)
    rated = lookup_genre_decay(pf.withColumn("genre", normalize_genre(F.col("primary_genre"))), decay, "genre")
    weeks = F.datediff(F.col("context_date"), F.col("premiere_date")) / F.lit(7.0)
    decay_factor = F.when(F.col("premiere_date").isNull(), F.lit(1.0)).otherwise(
        fx.temporal_decay(weeks, "rate", "floor")
    )
    completion = fx.completion_quality(F.lit(0.50), F.lit(0.45))
    views = (
        F.col("base_views") * completion * F.col("geo") * F.col("experience")
        * F.col("factor") * F.col("adjustment") * F.col("_decay")
    )
    return rated.withColumn("_decay", decay_factor).withColumn("views", views)


def predict_views(titles: DataFrame, base_views: DataFrame, contexts: DataFrame, decay: DataFrame,
                  availability: DataFrame, affinity: DataFrame, region: str | None, as_of) -> DataFrame:
    """Predicted views, hours and band for every title with positive base
    views under the region's context (the latest context row not after
    ``as_of``), or in every region that has one if ``region`` is None.
    Repeated title keys multiply, as in any inner join."""
    adj = context_factors(select_context(contexts, region, as_of))
    selected = titles.join(base_views.filter(F.col("base_views") > 0), "title_uid", "inner")
    # All regions in one row, so that titles fan out without a shuffle.
    regions = adj.agg(F.collect_list(F.struct(*adj.columns)).alias("_regions")).withColumn("_one", F.lit(1))
    fanned = selected.drop(*adj.columns).withColumn("_one", F.lit(1)).join(F.broadcast(regions), "_one").select("*", F.inline("_regions"))
    out = model_views(fanned, decay, availability, affinity)
    rt = F.col("runtime_minutes")
    runtime = F.when(rt.isNull() | (rt == 0), F.lit(DEFAULT_RUNTIME_MIN)).otherwise(rt)
    return out.select(
        "title_uid", "region", "context_date", "views",
        (F.col("views") * (runtime / F.lit(60.0))).alias("hours"),
        (F.lit(1.0 - BAND_MARGIN) * F.col("views")).alias("low"),
        (F.lit(1.0 + BAND_MARGIN) * F.col("views")).alias("high"),
        F.col("factor").alias("platform_factor"),
        (F.col("adjustment") * F.col("_decay")).alias("adjustment_decay"),
        quarter_title(F.col("context_date")).alias("quarter"),
    )


def latest_known(days: DataFrame, contexts: DataFrame, day: str = "period_start") -> DataFrame:
    """``days`` (``region``, ``day``) with the columns of the region's latest
    context not after that day; days before the first context are left out.

    An as-of join: contexts and days are stacked by region and date, and each
    day takes the last context before or on it. Both sides are calendars, one
    row per region and date, so a region's rows are few.
    """
    known = F.struct(*[F.col(c) for c in contexts.columns if c != "region"])
    stacked = contexts.select("region", F.col("context_date").alias(day), known.alias("_context"), F.lit(False).alias("_asked"))
    stacked = stacked.unionByName(days.select("region", day, F.lit(True).alias("_asked")).distinct(), allowMissingColumns=True)
    so_far = Window.partitionBy("region").orderBy(day).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = stacked.withColumn("_context", F.last("_context", ignorenulls=True).over(so_far))
    return latest.where("_asked and _context is not null").select("region", day, "_context.*")


def backtest_weeks(measured: DataFrame, titles: DataFrame, base_views: DataFrame, contexts: DataFrame, decay: DataFrame,
                   availability: DataFrame, affinity: DataFrame, region: str = "US") -> DataFrame:
    """Compare ``measured`` (``title_uid``, ``period_start``, ``measured``) with
    what the model would have predicted on the first day of each week.

    All weeks run in one job: each takes the latest context known at its start,
    and only titles measured in a week are predicted for it. One row per week.
    """
    weeks = measured.select("period_start").distinct().withColumn("region", F.lit(region))
    known = latest_known(weeks, contexts.where(F.col("region") == region))
    factors = context_factors(known.drop("period_start").distinct())
    by_week = known.select("region", "context_date", "period_start").join(factors, ["region", "context_date"])
    selected = titles.join(base_views.where("base_views > 0"), "title_uid").drop("period_start", "measured", *factors.columns)
    rows = measured.where("measured > 0").join(by_week, "period_start").join(selected, "title_uid")
    pairs = model_views(rows, decay, availability, affinity, ["period_start", "measured"])
    error = F.abs((F.col("measured") - F.col("views")) / (F.col("measured") + 1))
    return pairs.where("views is not null").groupBy("period_start").agg(
        F.count("*").alias("comparisons"), F.sum("measured").alias("measured_views"), F.sum("views").alias("predicted_views"),
        (100 * F.avg(error)).alias("smape"),
    ).select("period_start", "comparisons", "measured_views", "predicted_views",
             (F.col("predicted_views") / F.col("measured_views")).alias("bias"), "smape")


def prediction_summary(predictions: DataFrame) -> DataFrame:
    """Count, total views, total hours and mean views; all 0 on empty input."""
    n = F.count(F.lit(1))
    return predictions.agg(
        n.alias("predictions"),
        F.coalesce(F.sum("views"), F.lit(0.0)).alias("total_views"),
        F.coalesce(F.sum("hours"), F.lit(0.0)).alias("total_hours"),
        F.coalesce(F.try_divide(F.sum("views"), n), F.lit(0.0)).alias("mean_views"),
    )
