"""Chart conforming, deduplication, coverage gaps and summaries."""

import datetime as dt

from pyspark.sql import functions as F

from viewcube.operators import charts as ch
from viewcube.plans import charts as plans

RAW = ("provider_title_id string, imdb_ref string, tmdb_ref string, title string, points string, rank string, "
       "collection_date string, country_code string, platform_slug string, platform_name string, "
       "content_type string, source string, seq long")


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


def test_conform_sample_row(spark):
    row = ("123", " 123456 ", "12345.0", "T", "1,500", "1", "2024-01-15", "united-states", "disney-plus", None,
           "", "web", 1)
    (c,) = ch.conform_feed(_raw(spark, [row]), dt.datetime(2026, 1, 1)).collect()
    assert (c.imdb_id, c.tmdb_id, c.points, c.chart_rank, c.country, c.platform, c.content_type) == \
        ("tt0123456", 12345, None, 1, "US", "disney_plus", None)
    assert c.collection_date == dt.date(2024, 1, 15)


def test_best_record_score_beats_ids(spark):
    rows = [("a", "tt1", "5", "T", "0", "1", "2024-01-01", "US", "hulu", None, "movie", "api", 1),
            ("a", None, None, "T", "16000", "2", "2024-01-01", "US", "hulu", None, "movie", "api", 2),
            ("a", None, None, "T", "16000", "2", "2024-01-01", "US", "hulu", None, "movie", "api", 3),
            (None, None, None, None, None, None, None, None, None, None, None, "api", 4),
            (None, None, None, None, "1", None, None, None, None, None, None, "api", 5)]
    conformed = ch.conform_feed(_raw(spark, rows))
    best = ch.dedup_best_record(conformed)
    got = {(r.title_id, r.seq) for r in best.collect()}
    assert got == {("a", 2), (None, 5)}
    again = ch.dedup_best_record(best.drop("score"))
    assert sorted(r.seq for r in again.collect()) == [2, 5]
    shuffled = ch.dedup_best_record(conformed.repartition(7, "seq").orderBy(F.desc("seq")))
    assert sorted(r.seq for r in shuffled.collect()) == [2, 5]


def test_first_seen_keeps_lowest_seq(spark):
    rows = [("a", None, None, "T", "1", "1", "2024-01-02", "US", "hulu", None, "movie", "api", 9),
            ("a", None, None, "T", "1", "1", "2024-01-01", "US", "hulu", None, "movie", "api", 4)]
    (r,) = ch.dedup_first_seen(ch.conform_feed(_raw(spark, rows))).collect()
    assert r.seq == 4


def test_daily_gaps_brute_force(spark):
    rows = [("a", None, None, "T", "1", "1", "2025-10-01", "US", "netflix", None, "movie", "api", 1),
            ("b", None, None, "T", "1", "1", "2025-10-02", "GB", "hulu", None, "tv_show", "api", 2),
            ("c", None, None, "T", "1", "1", "2025-11-02", "GB", "hulu", None, "tv_show", "api", 3)]
    charts = ch.conform_feed(_raw(spark, rows))
    start, end = dt.date(2025, 10, 1), dt.date(2025, 10, 3)
    gaps = {tuple(r) for r in ch.daily_coverage_gaps(spark, charts, start, end, ["US", "GB"], ["netflix", "hulu"],
                                                       ["movie", "tv_show"]).collect()}
    seen = {(dt.date(2025, 10, 1), "US", "netflix", "movie"), (dt.date(2025, 10, 2), "GB", "hulu", "tv_show")}
    grid = {(start + dt.timedelta(days=i), c, p, t) for i in range(3) for c in ["US", "GB"]
            for p in ["netflix", "hulu"] for t in ["movie", "tv_show"]}
    assert gaps == grid - seen
    weekly = {tuple(r) for r in ch.weekly_coverage_gaps(spark, charts, dt.date(2025, 10, 1), dt.date(2025, 10, 10),
                                                        ["US", "GB"], ["netflix", "hulu"]).collect()}
    mondays = [dt.date(2025, 9, 29), dt.date(2025, 10, 6)]
    assert weekly == {(m, c, p) for m in mondays for c in ["US", "GB"] for p in ["netflix", "hulu"]} - {
        (mondays[0], "US", "netflix"), (mondays[0], "GB", "hulu")}


def test_points_by_country(spark):
    rows = [("a", None, None, "T", "10", "1", "2024-01-01", "US", "hulu", None, "movie", "api", 1),
            ("a", None, None, "T", None, "1", "2024-02-01", "US", "max", None, "movie", "api", 2),
            ("a", None, None, "T", "5", "1", "2024-05-01", "ES", "max", None, "movie", "api", 3)]
    out = {r.quarter: r for r in ch.points_by_country(ch.conform_feed(_raw(spark, rows))).collect()}
    assert out["q1_2024"].US == 10.0 and out["q1_2024"].GB is None
    assert out["q2_2024"].US is None


def test_chart_jobs_run_on_odd_tables(spark, data_root):
    odd = f"{data_root}/odd"
    (v,) = plans.validate_chart_table(spark, odd).collect()
    n = spark.read.parquet(f"{odd}/chart_feed.parquet").count()
    assert v.rows == n
    best = plans.dedup_chart_observations(spark, odd)
    assert best.count() == best.select(*ch.CHART_KEYS).distinct().count()
