"""Chart careers, trends, source accounting and flat API items against plain Python."""

import datetime as dt
import json
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from viewcube.operators import charts as ch
from viewcube.plans import charts


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_careers_equal_plain_python(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    groups = defaultdict(list)
    for r in charts.dedup_chart_observations(spark, base).collect():
        if r.title_id is not None and r.collection_date is not None:
            groups[r.title_id, r.country].append(r)
    got = {(r.title_id, r.country): r for r in charts.title_chart_careers(spark, base).collect()}
    assert got.keys() == groups.keys()
    for key, rows in groups.items():
        days = {r.collection_date for r in rows}
        longest = max(next(n for n in range(1, len(days) + 2) if d + dt.timedelta(n) not in days) for d in days)
        ranks = [r.chart_rank for r in rows if r.chart_rank and r.chart_rank > 0]
        g = got[key]
        assert (g.days_charted, g.longest_run, g.first_date, g.last_date) == (len(days), longest, min(days), max(days))
        assert (g.platforms, g.best_rank) == (len({r.platform for r in rows} - {None}), min(ranks, default=None))
        assert math.isclose(g.total_points, sum(r.points or 0 for r in rows), abs_tol=1e-6)


def test_order_and_repeats_leave_careers_alone(spark, small):
    feed = spark.read.parquet(f"{small}/chart_feed.parquet")
    careers = [
        ch.title_careers(ch.dedup_best_record(ch.conform_feed(rows))).drop("total_points")
        for rows in (feed, feed.unionByName(feed.limit(50)).orderBy(F.desc("seq")))
    ]
    assert careers[0].exceptAll(careers[1]).isEmpty() and careers[1].exceptAll(careers[0]).isEmpty()


def test_trend_falls_to_zero_only_in_covered_quarters(spark):
    points = spark.createDataFrame(
        [("a", "A", "q4_2024", 10.0, None), ("b", "B", "q1_2025", 4.0, 0.0), ("b", "B", "q2_2025", 5.0, 7.0), ("a", "A", "q4_2025", 1.0, None)],
        "title_id string, title string, quarter string, US double, GB double",
    )
    got = {(r.title_id, r.country, r.quarter): tuple(r)[4:] for r in ch.points_trend(points, ["US", "GB"]).collect()}
    assert got == {
        ("a", "US", "q4_2024"): (10.0, None, None, None, None),
        ("a", "US", "q1_2025"): (0.0, 10.0, -10.0, -100.0, "fall"),
        ("b", "US", "q1_2025"): (4.0, 0.0, 4.0, None, "rise"),
        ("b", "US", "q2_2025"): (5.0, 4.0, 1.0, 25.0, "steady"),
        ("b", "GB", "q1_2025"): (0.0, 0.0, 0.0, None, "steady"),
        ("b", "GB", "q2_2025"): (7.0, 0.0, 7.0, None, "rise"),
        ("a", "US", "q4_2025"): (1.0, None, None, None, None),
    }


def test_accounting_keeps_one_row_per_key(spark):
    rows = [
        ("t", 5.0, "web", 0, 9), ("t", 5.0, "api", 1, 1), ("t", 5.0, "pages", 2, None), ("t", 5.0, "web", 0, 9),
        ("u", 1.0, "web", 0, 1), ("u", 1.2, "api", 1, 7), ("u", 1.2, "api", 0, 8), (None, 0.0, None, 0, 1),
    ]
    stacked = spark.createDataFrame(rows, "title_id string, score double, source string, origin int, seq long").selectExpr(
        "*", "date'2025-01-01' as collection_date", "cast(null as string) as country", "'max' as platform"
    )
    got = {r.source: (r.rows_in, r.rows_kept, r.rows_replaced) for r in ch.source_accounting(stacked).collect()}
    assert got == {"web": (3, 1, 2), "api": (3, 1, 2), "pages": (1, 0, 1), None: (1, 1, 0)}


def test_kept_rows_add_up_to_the_keys(spark, small):
    got = charts.merged_chart_reconcile(spark, small).collect()
    feed = charts.conform_chart_feed(spark, small)
    api = charts.api_daily_charts(spark, small)
    assert {r.source for r in got} >= {"api", "pages", "web"}
    assert sum(r.rows_kept for r in got) >= feed.select(*ch.CHART_KEYS).distinct().count()
    assert sum(r.rows_in for r in got if r.source != "pages") == feed.count() + api.count()
