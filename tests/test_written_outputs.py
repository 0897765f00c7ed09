"""Jobs that write: what they store equals what the lazy job returns."""

import pytest
from pyspark.sql import functions as F

from viewcube.operators import seasons as se
from viewcube.plans import charts, cube, prediction, seasons


def _same(left, right):
    right = right.select(left.columns)
    assert left.count() > 0 and left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_cube_job_writes_every_year_and_its_reports(spark, small, tmp_path):
    out = cube.run_cube(spark, small, str(tmp_path))
    platforms = spark.read.parquet(f"{out}/platform")
    _same(cube.platform_views(spark, small), platforms.where("year = 2025"))
    territories = spark.read.parquet(f"{out}/country")
    _same(cube.country_views(spark, small), territories)
    assert platforms.select("year").distinct().count() == territories.select("year").distinct().count() > 1
    assert spark.read.json(f"{out}/reconcile_countries/summary").where("not passed").isEmpty()
    assert (tmp_path / "reconcile_platforms" / "summary").is_dir()


def test_prediction_job_covers_each_region_by_its_own_context(spark, small, tmp_path):
    out = prediction.run_prediction(spark, small, str(tmp_path), region=None)
    stored = spark.read.parquet(f"{out}/predictions")
    regions = [r.region for r in stored.select("region").distinct().collect()]
    assert len(regions) > 1
    for region in ("US", next(r for r in regions if r != "US")):
        _same(prediction.predict_title_views(spark, small, region), stored.where(F.col("region") == region))
    report = spark.read.json(f"{out}/report/summary").first()
    assert report.predictions == stored.count()
    assert report.total_views == pytest.approx(stored.agg(F.sum("views")).first()[0])


def test_conformed_charts_are_stored_whole(spark, small, tmp_path):
    out = charts.run_conform_chart_feed(spark, small, str(tmp_path / "charts"))
    assert spark.read.parquet(out).count() == charts.conform_chart_feed(spark, small).count()


def test_seasons_add_up_to_their_show(spark, small):
    got = seasons.season_split_reconcile(spark, small)
    assert got.where("not passed or loss < 0").isEmpty()
    shows = seasons.classify_season_need(spark, small).where("need = 'needs_split'")
    assert got.count() == 23 * shows.select("title_uid").distinct().count() > 0


def test_a_lost_season_fails_the_reconciliation(spark, small):
    shows, rows = spark.read.parquet(f"{small}/show_totals.parquet"), seasons.allocate_show_seasons(spark, small)
    short = se.reconcile_seasons(shows, rows.where("count_source is null or season_number = 1"))
    assert not short.where("not passed and loss > seasons").isEmpty()
