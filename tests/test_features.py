"""Title features, factor branches and detail overlays against plain Python."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from viewcube.functions import factors as fx
from viewcube.operators import charts as ch
from viewcube.plans import cube

# feature: source column, value of a null, lowest and highest value
BOUNDED = {
    "x_trend_velocity": ("points_change", 0.0, -1.0, 1.0),
    "x_award_momentum": ("awards_count", 0.0, 0.0, 10.0),
    "x_search_volume": ("google_search_volume", 0.0, 0.0, 100.0),
    "x_instagram_engagement": ("instagram_engagement", 0.0, 0.0, 1.0),
    "x_news_aberration": ("news_mentions", 0.0, 0.0, 5.0),
    "x_weather_impact": ("weather_impact", 1.0, 0.8, 1.2),
    "x_holiday_weight": ("holiday_weight", 1.0, 0.9, 1.35),
    "x_sports_competition": ("sports_competition", 1.0, 0.6, 1.0),
    "x_sub_growth_region": ("subscriber_growth", 0.0, -0.1, 0.3),
}


def _features(t, rates):
    def clip(value, low, high):
        return max(low, min(high, value))

    def num(name, default=0.0):
        return default if t[name] is None else float(t[name])

    want = {name: clip(num(source, default), low, high) for name, (source, default, low, high) in BOUNDED.items()}
    want["x_social_buzz"] = clip((num("twitter_mentions") + num("instagram_engagement") * 1e6) / 1e5, 0, 100)
    want["x_critical_score"] = clip(0.5 * num("critics_score") + 0.5 * num("metacritic_score"), 0, 100)
    want["x_audience_score"] = clip(6 * num("imdb_rating") + 0.4 * num("audience_score"), 0, 100)
    premiere = t["premiere_date"]
    month = premiere.month if premiere else 6
    want["x_seasonal_index"] = clip(1 + 0.25 * math.sin(2 * math.pi * (month - 1) / 12 - math.pi / 2), 0.75, 1.25)
    days = (dt.date(2026, 1, 15) - premiere).days if premiere else 365
    genres = t["genres"]
    genre = (genres[0].lower().replace(" ", "_") if genres[0] else None) if genres else "drama_serial"
    want["x_decay_position"] = clip(1 - math.exp(-rates.get(genre, 0.019) * days), 0, 1)
    budget = num("budget")
    want["x_budget_tier"] = 1 + sum(budget > edge for edge in (1e6, 1e7, 5e7, 1e8))
    return [t["title_uid"], *want.values()]


def _rough(row):
    return [str(row[0]), *(round(v, 6) for v in row[1:])]


def test_factor_branches(spark):
    rows = spark.createDataFrame(
        [(True, True, 1, 15.0, 0.03), (True, True, 3, None, 0.03), (True, False, 3, 30.0, 0.01), (False, True, 1, 0.0, None), (None, None, 2, 7.5, 0.01)],
        "ex boolean, main boolean, n int, rate double, buffer double",
    )
    premium = rows.select(fx.exclusivity_premium("ex", "main", "n")).collect()
    assert [r[0] for r in premium] == [1.45, 1.28, 1.12, 1.0, 1.0]
    quality = rows.select(fx.experience_factor(F.lit(0.75), "rate", "buffer")).collect()
    assert [r[0] for r in quality] == pytest.approx([1.1 + 0.05 - 0.003, 1.1, 1.1 + 0.15, 1.1, 1.1])
    points = spark.createDataFrame([(0.9, 0.95), (-9.0, 0.0), (9.0, 9.0)], "a double, b double")
    assert [r[0] for r in points.select(fx.completion_quality("a", "b")).collect()] == pytest.approx([1.44, 0.25, 4.0])


def test_details_overlay_only_what_they_know(spark):
    charts = spark.createDataFrame(
        [("a", "tt1", 1, "Old", "text", 90, 1), ("a", None, None, None, None, None, 2), ("b", "tt2", 2, "B", "b", 80, 3), (None, "tt3", 3, "C", "c", 70, 4)],
        "title_id string, imdb_id string, tmdb_id long, title string, overview string, runtime_minutes int, seq int",
    )
    details = spark.createDataFrame(
        [("a", None, 7, "New", None, 0), ("c", "tt9", 9, "Nobody", "x", 1), (None, "tt8", 8, "Nameless", "y", 2)],
        "title_id string, imdb_id string, tmdb_id long, title string, description string, length long",
    )
    got = ch.enrich_with_details(charts, details).select("seq", "imdb_id", "tmdb_id", "title", "overview", "runtime_minutes").orderBy("seq")
    assert [tuple(r) for r in got.collect()] == [
        (1, "tt1", 7, "New", "text", 90), (2, None, 7, "New", None, None), (3, "tt2", 2, "B", "b", 80), (4, "tt3", 3, "C", "c", 70)
    ]


def test_blocked_sample_is_the_smallest_uids_with_ties(spark, data_root, tmp_path):
    titles = spark.read.parquet(f"{data_root}/sf0.01/title_master.parquet")
    titles.unionByName(titles.orderBy("title_uid").limit(200)).write.parquet(str(tmp_path / "title_master.parquet"))
    got = [r.title_uid for r in cube.blocked_title_sample(spark, str(tmp_path)).collect()]
    gate = cube.release_gate(spark, str(tmp_path)).where("blocked").select("title_uid").collect()
    assert len(got) == 20 and sorted(got) == sorted(r.title_uid for r in gate)[:20]
