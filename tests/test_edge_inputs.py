"""Legal but unusual input: broken pages, tables in folders, many seasons."""

import shutil
from datetime import date, datetime

from pyspark.sql import functions as F
from viewcube.operators.seasons import allocate_seasons
from viewcube.plans import charts, ingest, quality


def test_tables_may_be_folders_of_parts(spark, small, tmp_path):
    (tmp_path / "one").mkdir()
    for name in ("chart_feed", "title_master"):
        shutil.copy(f"{small}/{name}.parquet", tmp_path / "one")
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/parts/{name}.parquet")
    for job in (ingest.stream_chart_ingest, ingest.stream_chart_dedup, quality.latest_catalog_snapshot):
        one, parts = job(spark, f"{tmp_path}/one"), job(spark, f"{tmp_path}/parts")
        assert one.count() == parts.count() > 0
        assert one.exceptAll(parts.select(one.columns)).isEmpty(), job.__name__


def test_one_weight_formula_for_any_season_count(spark, small):
    shows = spark.read.parquet(f"{small}/show_totals.parquet").limit(1)
    shows = shows.withColumns({
        "title_type": F.lit("tv_show"), "season_number": F.lit(None).cast("string"), "max_seasons": F.lit(250),
        "total_views": F.lit("1000000000")})
    counts = spark.createDataFrame([], "_lk_key long, _lk_n int")
    got = {r["season_number"]: r["total_views"] for r in allocate_seasons(spark, shows, counts).collect()}
    total = sum(0.8**i for i in range(250))
    assert got == {i + 1: int(1e9 * (0.8**i / total)) for i in range(250)}


def test_merged_charts_hold_card_pages(spark, tmp_path, small):
    for name in ("chart_feed", "api_payloads"):
        spark.read.parquet(f"{small}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    card = '<div class="chart-item"><a href="/title/card-film/">Card film</a></div>'
    page = [("http://x/top", card, "netflix", "united-states", date(2024, 5, 1), "movies")]
    columns = "url string, html string, platform string, country string, collection_date date, content_type string"
    spark.createDataFrame(page, columns).write.parquet(f"{tmp_path}/chart_html.parquet")
    assert [r["title_id"] for r in charts.merge_chart_sources(spark, str(tmp_path)).collect()] == ["card-film"]
