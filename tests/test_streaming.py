"""Streaming ingestion: append-once and best-record upsert against the batch jobs.

The feed is landed as several files in stages; the query is stopped after
each stage and restarted from its checkpoint, and once more with no new
input. The final tables must equal the batch results exactly.
"""

import pandas as pd

from viewcube.operators.charts import CHART_KEYS, conform_feed, dedup_best_record
from viewcube.streaming import ingest

PARTS = 4


def _land(small: str, landing, order):
    """Split the feed by ingest position into PARTS files; return a function
    that lands the files of the given part numbers."""
    feed = pd.read_parquet(f"{small}/chart_feed.parquet").sort_values("seq", kind="stable")
    chunks = [feed.iloc[i::PARTS] if order == "interleaved" else feed.iloc[i * len(feed) // PARTS:
                                                                           (i + 1) * len(feed) // PARTS]
              for i in range(PARTS)]

    def land(parts):
        for i in parts:
            chunks[i].to_parquet(landing / f"chart_feed_{i}.parquet", index=False)
    return land


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ingest_appends_every_row_once_across_restarts(spark, small, tmp_path):
    landing, table, ck = tmp_path / "landing", str(tmp_path / "table"), str(tmp_path / "ck")
    landing.mkdir()
    land = _land(small, landing, "blocks")
    schema = spark.read.parquet(f"{small}/chart_feed.parquet").schema

    land([0])
    ingest.ingest_charts(spark, str(landing), schema, table, ck, max_files=1)
    land([1, 2, 3])
    ingest.ingest_charts(spark, str(landing), schema, table, ck, max_files=1)
    ingest.ingest_charts(spark, str(landing), schema, table, ck)  # nothing new

    got = spark.read.parquet(table).select(*ingest.STREAM_COLUMNS)
    want = conform_feed(spark.read.parquet(f"{small}/chart_feed.parquet")).select(*ingest.STREAM_COLUMNS)
    assert got.count() == want.count()
    assert _multiset(got) == _multiset(want)


def test_upsert_keeps_best_record_for_any_arrival_order(spark, small, tmp_path):
    landing, table, ck = tmp_path / "landing", str(tmp_path / "table"), str(tmp_path / "ck")
    landing.mkdir()
    land = _land(small, landing, "interleaved")
    schema = spark.read.parquet(f"{small}/chart_feed.parquet").schema

    # Later ingest positions land first, so earlier (and sometimes better)
    # records arrive late and must replace or lose to the kept ones.
    land([3])
    ingest.upsert_best_charts(spark, str(landing), schema, table, ck)
    land([1, 2])
    ingest.upsert_best_charts(spark, str(landing), schema, table, ck, max_files=1)
    land([0])
    ingest.upsert_best_charts(spark, str(landing), schema, table, ck)
    ingest.upsert_best_charts(spark, str(landing), schema, table, ck)  # nothing new

    cols = [*CHART_KEYS, "points", "chart_rank", "imdb_id", "tmdb_id", "seq", "score"]
    got = ingest.read_best_charts(spark, table).select(*cols)
    want = dedup_best_record(conform_feed(spark.read.parquet(f"{small}/chart_feed.parquet"))).select(*cols)
    assert got.count() == want.count()
    assert got.select(*CHART_KEYS).distinct().count() == got.count()
    assert _multiset(got) == _multiset(want)


def test_upsert_replaces_only_with_a_better_record(spark, tmp_path):
    # Made-up chart rows for one key: a plain row, then a late row with an
    # IMDb id (better), then a late row with more points but no ids (worse).
    base = {"provider_title_id": "t1", "title": "A", "collection_date": "2025-01-01", "country_code": "US",
            "platform_name": "Netflix", "source": "api"}
    rows = [dict(base, seq=1, points="100", imdb_ref="", tmdb_ref=""),
            dict(base, seq=2, points="50", imdb_ref="123", tmdb_ref=""),
            dict(base, seq=3, points="900", imdb_ref="", tmdb_ref="")]
    landing, table, ck = tmp_path / "landing", str(tmp_path / "table"), str(tmp_path / "ck")
    landing.mkdir()
    for i, r in enumerate(rows):
        pd.DataFrame([r]).to_parquet(landing / f"chart_feed_{i}.parquet", index=False)
    schema = spark.read.parquet(str(landing / "chart_feed_0.parquet")).schema
    for i in range(len(rows)):
        # Restart after every landed file, one file per batch.
        ingest.upsert_best_charts(spark, str(landing), schema, table, ck, max_files=1)
    kept = ingest.read_best_charts(spark, table).collect()
    assert len(kept) == 1
    assert kept[0]["seq"] == 2 and kept[0]["imdb_id"] == "tt0000123"
    assert abs(kept[0]["score"] - 10.05) < 1e-9


def test_upsert_survives_a_crash_while_a_batch_is_written(spark, small, tmp_path):
    landing, table, ck = tmp_path / "landing", tmp_path / "table", tmp_path / "ck"
    landing.mkdir()
    land = _land(small, landing, "interleaved")
    schema = spark.read.parquet(f"{small}/chart_feed.parquet").schema
    land([0, 1])
    ingest.upsert_best_charts(spark, str(landing), schema, str(table), str(ck))
    land([2])
    ingest.upsert_best_charts(spark, str(landing), schema, str(table), str(ck))

    # The state after a crash in the second batch: its files are gone and it
    # was never committed.
    for file in [*table.glob("batch_id=1/*.parquet"), *(ck / "commits").glob("*1*")]:
        file.unlink()
    ingest.upsert_best_charts(spark, str(landing), schema, str(table), str(ck))

    # The stream goes on with a compacted table.
    compacted = str(tmp_path / "compacted")
    ingest.compact_best_charts(spark, str(table), compacted)
    land([3])
    ingest.upsert_best_charts(spark, str(landing), schema, compacted, str(ck))
    got = ingest.read_best_charts(spark, compacted)
    want = dedup_best_record(conform_feed(spark.read.parquet(f"{small}/chart_feed.parquet"))).select(*got.columns)
    assert _multiset(got) == _multiset(want)
