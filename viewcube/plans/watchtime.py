"""Watch-time jobs: minutes to views, subscriber sanity, weekly territories,
ground truth and weighted view value."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcube.operators import learn, watchtime as wt
from viewcube.sources import params
from viewcube.sources.tables import read_table

AS_OF = _dt.date(2026, 1, 15)


def _rules(spark, base_dir):
    return params.load_duration_rules(read_table(spark, base_dir, "param_docs"))


def estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watch-minute rows with duration, method and view estimates."""
    return wt.estimate_views_from_minutes(read_table(spark, base_dir, "watch_minutes"), _rules(spark, base_dir))


def minutes_to_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total minutes watched converted into views with content-aware durations."""
    return estimates(spark, base_dir).select("title", "platform", "duration_used", "method", "views",
                                             "legacy_views", "inflation")


def subscriber_sanity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views per US subscriber of every estimate with a platform."""
    return wt.subscriber_sanity(estimates(spark, base_dir), _rules(spark, base_dir))


def weekly_views_by_territory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly minutes to US, world and territory weekly views."""
    return wt.weekly_views_by_territory(read_table(spark, base_dir, "weekly_minutes"))


def weekly_title_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly US views per title with change, week since release and rank."""
    return wt.weekly_title_performance(read_table(spark, base_dir, "weekly_minutes"), read_table(spark, base_dir, "title_master"))


def weekly_subscriber_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measured weeks that imply more views than subscribers can give."""
    return wt.weekly_subscriber_audit(read_table(spark, base_dir, "weekly_minutes"))


def ground_truth_by_priority(spark: SparkSession, base_dir: str) -> DataFrame:
    """One reported-hours figure per title from the most trusted source."""
    return wt.truth_by_priority(read_table(spark, base_dir, "reported_hours"))


def truth_hours_to_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported hours converted into views with each title's runtime."""
    return wt.truth_hours_to_views(ground_truth_by_priority(spark, base_dir),
                                   read_table(spark, base_dir, "title_master"))


def weighted_view_value(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Weighted view value of every title with base views."""
    titles = read_table(spark, base_dir, "title_master")
    docs = read_table(spark, base_dir, "param_docs")
    featured = learn.add_features(titles, learn.decay_lambdas(docs), as_of)
    j = featured.join(read_table(spark, base_dir, "seed_views"), "title_uid", "inner")
    value = wt.weighted_view_value(F.col("base_views"), F.col("completion_rate"), F.col("platform"),
                                   F.col("x_decay_position"))
    return j.select("title_uid", value.alias("value"))
