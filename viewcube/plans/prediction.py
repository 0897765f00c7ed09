"""Jobs of the factor model: parameters, context factors and predictions.

Each function reads the input tables from ``base_dir`` and returns a lazy
DataFrame; the ``run_*`` functions also write their outputs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcube.operators import lookups, predict
from viewcube.operators.watchtime import weekly_us_views
from viewcube.sources import params, sinks
from viewcube.sources.tables import read_table

AS_OF = _dt.date(2026, 1, 15)
REGION = "US"
SHARE_COUNTRIES = ["US", "GB", "DE", "JP", "BR", "FR"]


def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "param_docs")


def load_genre_decay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Genre decay rates and floors: built-in defaults overridden by the
    stored genre-decay document."""
    return params.load_genre_decay(spark, _docs(spark, base_dir))


def load_platform_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country-by-platform market shares from the platform-weights document."""
    return params.load_platform_shares(_docs(spark, base_dir))


def load_genre_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Genre-by-platform affinity multipliers, each genre's default flagged."""
    return params.load_genre_affinity(_docs(spark, base_dir))


def load_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which platforms each country's availability list names."""
    return params.load_availability(_docs(spark, base_dir))


def load_duration_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered view-duration rules and subscriber-ratio thresholds."""
    return params.load_duration_rules(_docs(spark, base_dir))


def context_adjustment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weather, event, health and economic factors per region and date."""
    return predict.context_adjustment(read_table(spark, base_dir, "market_context"))


def event_impact_by_platform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event factor per context and platform with platform modifiers."""
    return predict.event_impact_by_platform(read_table(spark, base_dir, "market_context"))


def title_decay_curve(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Temporal decay factor and half-life of every catalogue title."""
    return predict.title_decay_curve(read_table(spark, base_dir, "title_master"),
                                     load_genre_decay(spark, base_dir), as_of)


def platform_factor(spark: SparkSession, base_dir: str, region: str = REGION) -> DataFrame:
    """Platform reach, exclusivity, original and affinity multiplier per title."""
    return predict.platform_factor(read_table(spark, base_dir, "title_master"),
                                   load_availability(spark, base_dir), load_genre_affinity(spark, base_dir), region)


def platform_share_lookup(spark: SparkSession, base_dir: str, countries: list[str] | None = None) -> DataFrame:
    """Market share of every title's platform in each listed country."""
    titles = read_table(spark, base_dir, "title_master").select("title_uid", "platform")
    rows = titles.withColumn("country", F.explode(F.array(*[F.lit(c) for c in (countries or SHARE_COUNTRIES)])))
    out = lookups.platform_share(rows, load_platform_shares(spark, base_dir), F.col("country"), F.col("platform"))
    return out.select("title_uid", "country", "platform", "share")


def predict_title_views(spark: SparkSession, base_dir: str, region: str | None = REGION, as_of=AS_OF) -> DataFrame:
    """Predicted views, hours and band of every title with base views."""
    return predict.predict_views(
        read_table(spark, base_dir, "title_master"),
        read_table(spark, base_dir, "seed_views"),
        read_table(spark, base_dir, "market_context"),
        load_genre_decay(spark, base_dir),
        load_availability(spark, base_dir),
        load_genre_affinity(spark, base_dir),
        region,
        as_of,
    )


def predict_views_all_regions(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Predicted views of every title in every region, each under its own context."""
    return predict_title_views(spark, base_dir, None, as_of)


def weekly_prediction_backtest(spark: SparkSession, base_dir: str, region: str = REGION) -> DataFrame:
    """Measured weeks against what the model would have predicted at the time."""
    measured = weekly_us_views(read_table(spark, base_dir, "weekly_minutes"))
    return predict.backtest_weeks(
        measured.groupBy("title_uid", "period_start").agg(F.sum("us_views").alias("measured")),
        read_table(spark, base_dir, "title_master"),
        read_table(spark, base_dir, "seed_views"),
        read_table(spark, base_dir, "market_context"),
        load_genre_decay(spark, base_dir),
        load_availability(spark, base_dir),
        load_genre_affinity(spark, base_dir),
        region,
    )


def prediction_report(spark: SparkSession, base_dir: str, region: str = REGION, as_of=AS_OF) -> DataFrame:
    """Count, total views, total hours and mean views of a prediction run."""
    return predict.prediction_summary(predict_title_views(spark, base_dir, region, as_of))


def run_prediction(spark: SparkSession, base_dir: str, out_dir: str, region: str | None = REGION, as_of=AS_OF) -> str:
    """Write predictions (partitioned by quarter) and the JSON run report, for
    one region or, with None, for all.

    The predictions are written once and the report is computed from the
    written table, so the model is not evaluated twice.
    """
    pred_path = f"{out_dir}/predictions"
    sinks.write_parquet(predict_title_views(spark, base_dir, region, as_of), pred_path, ["quarter"])
    written = spark.read.parquet(pred_path)
    summary = predict.prediction_summary(written).withColumns(
        {"region": F.lit(region).cast("string"), "as_of": F.lit(str(as_of)).cast("date")}
    )
    sinks.write_json_report(summary, f"{out_dir}/report", written)
    return out_dir
