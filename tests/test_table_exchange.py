"""Tables that are replaced or handed over: nothing is lost on the way."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewcube.plans import charts, ingest
from viewcube.sources import sinks, tables, versions


def test_a_stopped_write_leaves_the_old_table(spark, tmp_path):
    table = str(tmp_path / "details")
    assert versions.read_current(spark, table) is None
    versions.replace_table(spark.range(5), table)
    old = versions.read_current(spark, table)
    failing = old.withColumn("id", F.when(F.col("id") == 3, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="stopped"):
        versions.replace_table(failing, table)
    assert versions.read_current(spark, table).count() == 5
    versions.replace_table(versions.read_current(spark, table).where("id < 2"), table)
    assert versions.read_current(spark, table).count() == 2 and old.count() == 5


def test_merging_details_twice_changes_nothing(spark, data_root, tmp_path):
    small = f"{data_root}/sf0.01"
    table = str(tmp_path / "details")
    charts.merge_title_details(spark, small, table)
    once = versions.read_current(spark, table)
    charts.merge_title_details(spark, small, table)
    twice = versions.read_current(spark, table)
    assert once.count() == charts.title_detail_upsert(spark, small).count() > 0
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_csv_keeps_every_field(spark, tmp_path):
    rows = [(1, 'say "hi", then\nleave\r\nnow'), (2, " spaced \t"), (3, None), (4, ""), (5, "back\\slash\\"), (6, '"'), (None, "größe, 日本")]
    df = spark.createDataFrame(rows, "id long, text string")
    good, rejected = tables.split_rejected(tables.scan_csv(spark, sinks.write_csv(df, str(tmp_path / "csv")), df.schema))
    assert sorted(map(tuple, good.collect()), key=str) == sorted(rows, key=str)
    assert rejected.isEmpty()


def test_malformed_csv_rows_are_set_aside_with_their_text(spark, tmp_path):
    (tmp_path / "in.csv").write_text('id,text\n1,a\nx,b\n3,"c,d"\n4,e,f\n')
    good, rejected = tables.split_rejected(tables.scan_csv(spark, str(tmp_path / "in.csv"), StructType.fromDDL("id long, text string")))
    assert [tuple(r) for r in good.orderBy("id").collect()] == [(1, "a"), (3, "c,d")]
    assert sorted(r[0] for r in rejected.collect()) == ["4,e,f", "x,b"]


def test_charts_survive_the_csv_exchange(spark, small):
    sent, received = charts.conform_chart_feed(spark, small), charts.chart_csv_exchange(spark, small)
    assert received.schema.simpleString() == sent.schema.simpleString()
    assert sent.count() > 0 and sent.exceptAll(received).isEmpty() and received.exceptAll(sent).isEmpty()


def test_an_empty_feed_gives_an_empty_table(spark, small, tmp_path):
    spark.read.parquet(f"{small}/chart_feed.parquet").limit(0).write.parquet(str(tmp_path / "chart_feed.parquet"))
    assert ingest.stream_chart_ingest(spark, str(tmp_path)).collect() == []
