"""Season, country and platform allocation: goldens and reconciliation."""

import pytest
from pyspark.sql import functions as F

from viewcube.operators import cube, seasons

SHOWS = ("title_uid string, imdb_id string, tmdb_id string, title string, title_type string, "
         "season_number string, max_seasons int, total_views string, views_us string")
NO_COUNTS = "_lk_key bigint, _lk_n int"


def test_strict_split_of_three_seasons(spark):
    shows = spark.createDataFrame([
        ("s1", "tt1", None, "Show", "tv_show", None, 3, "1,000,000", "-5"),
        ("m1", "tt2", None, "Film", "movie", None, None, "12,5", None),
        ("o1", None, "77.0", "Odd: It's", "tv_show", "0", 0, "", "junk"),
    ], SHOWS)
    counts = spark.createDataFrame([(77, 2)], NO_COUNTS)
    out = {r.title_uid: r for r in seasons.allocate_seasons(spark, shows, counts, 0.80).collect()}
    assert [out[f"tt1_s{i}"].total_views for i in (1, 2, 3)] == [409836, 327868, 262295]
    assert out["tt1_s1"].views_us == 0 and out["tt1_s1"].count_source == "own"
    assert out["m1"].total_views == 125 and out["m1"].count_source is None
    assert out["odd_its_s1"].count_source == "lookup" and out["odd_its_s2"].max_seasons == 2
    assert out["odd_its_s1"].total_views == 0 and out["odd_its_s1"].views_us == 0


def test_lenient_split_keeps_nulls_and_negatives(spark):
    shows = spark.createDataFrame([
        ("s1", None, None, "Show: A", "tv_show", "", 3, "1000000", "-1000"),
    ], SHOWS)
    out = sorted(seasons.allocate_seasons(spark, shows, spark.createDataFrame([], NO_COUNTS), 0.85,
                                          lenient=True).collect(), key=lambda r: r.season_number)
    assert [r.total_views for r in out] == [388726, 330417, 280855]
    assert [r.views_us for r in out] == [int(-1000 * w) for w in _weights(0.85, 3)]
    assert out[0].title_uid == "show:_a_s1" and out[0].views_ca is None


def _weights(rate, n):
    raw = [rate ** i for i in range(n)]
    return [w / sum(raw) for w in raw]


def test_split_loses_at_most_n_views(spark):
    rows = [(f"u{i}", f"tt{i}", None, "T", "tv_show", None, n, str(v), None)
            for i, (n, v) in enumerate([(2, 999), (7, 123457), (13, 10 ** 9 + 7), (1, 5)])]
    out = seasons.allocate_seasons(spark, spark.createDataFrame(rows, SHOWS), spark.createDataFrame([], NO_COUNTS))
    sums = {r.source_uid: r.s for r in out.groupBy("source_uid").agg(F.sum("total_views").alias("s")).collect()}
    for i, (n, v) in enumerate([(2, 999), (7, 123457), (13, 10 ** 9 + 7), (1, 5)]):
        assert v - n <= sums[f"u{i}"] <= v


def test_summary_matches_output(spark):
    shows = spark.createDataFrame([
        ("s1", "tt1", "5", "Show", "tv_show", None, 0, "10", None),
        ("s2", "tt2", None, "Show", "tv_show", "1", 4, "10", None),
        ("s3", None, "6", "Other", "special", None, 3, "10", None),
        ("s4", "tt4", "9", "Show", "tv_show", "0", None, "10", None),
    ], SHOWS)
    counts = spark.createDataFrame([(5, 3)], NO_COUNTS)
    out = seasons.allocate_seasons(spark, shows, counts)
    (s,) = seasons.allocation_summary(shows, counts).collect()
    assert s.final_rows == out.count() == 6
    assert (s.shows_split, s.seasons_created, s.lookup_hits, s.defaulted) == (2, 4, 1, 1)
    assert (s.shows_with_season, s.movies, s.other_rows) == (1, 0, 1)


def test_country_split_golden(spark):
    g = spark.createDataFrame([("t", 2025, "q1", 11_144_181)], "title_uid string, year int, period string, views long")
    rows = {r.country: r.views for r in cube.allocate_countries(g).collect()}
    assert rows["US"] == 4_123_346 and rows["GB"] == 724_371
    assert len(rows) == 18


def test_reconcile_and_regions(spark):
    q = spark.createDataFrame([("t", 2025, "q1", 1000), ("t", 2025, "q2", None)],
                              "title_uid string, year int, period string, views long")
    g = cube.global_periods(q)
    c = cube.allocate_countries(g)
    rec = {(r.year, r.period): r for r in cube.reconcile_countries(g, c).collect()}
    assert rec[(2025, "q1")].passed and rec[(2025, "q1")].country_total <= 1000
    assert rec[(2025, "q2")].diff_pct == 0.0
    regions = {r.region: r.views for r in cube.rollup_regions(c).filter("period = 'q1'").collect()}
    assert regions["na"] == int(1000 * 0.37) + int(1000 * 0.035)


def test_platform_split_renormalises_with_affinity(spark):
    by_country = spark.createDataFrame([("t", 2025, "q1", "US", 1000), ("t", 2025, "q1", "XX", 1000)],
                                       "title_uid string, year int, period string, country string, views long")
    genres = spark.createDataFrame([("t", "drama")], "title_uid string, genre string")
    shares = spark.createDataFrame([("US", "Netflix", 0.2), ("US", "hulu", 0.2), ("ROW", "max", 0.5)],
                                   "country string, platform string, share double")
    affinity = spark.createDataFrame([("drama", "netflix", 3.0, False), ("drama", None, 1.0, True)],
                                     "genre string, platform string, affinity double, is_default boolean")
    rows = {(r.country, r.platform): r for r in cube.allocate_platforms(by_country, genres, shares, affinity).collect()}
    assert rows[("US", "netflix")].percent == pytest.approx(75.0)
    assert rows[("US", "netflix")].views == 750 and rows[("US", "hulu")].views == 250
    assert rows[("XX", "max")].views == 1000
