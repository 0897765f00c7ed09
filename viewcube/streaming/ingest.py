"""Incremental chart ingestion with Structured Streaming.

Raw chart files land in a folder. ``ingest_charts`` conforms every landed
file and appends it once to a Parquet chart table; the file sink's commit
log and the checkpoint make restarts neither repeat nor skip a file.
``upsert_best_charts`` maintains the best record per chart key instead: each
micro-batch writes its own best records to a folder named by its batch id, and
readers pick the best of all batches. A batch that is replayed after a failure
replaces its own folder only, so rows of earlier batches are never at risk, and
rows that arrive in any order give the same table as the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewcube.operators.charts import CHART_KEYS, conform_feed, dedup_best_record
from viewcube.sources.sinks import write_parquet

STREAM_COLUMNS = ["title_id", "points", "chart_rank", "imdb_id", "tmdb_id", "collection_date", "country",
                  "platform", "content_type", "seq"]


def landed_stream(spark: SparkSession, landing: str, schema: StructType, file_glob: str = "*.parquet",
                  max_files: int | None = None) -> DataFrame:
    """Raw chart rows of the Parquet files, or folders of part files,
    matching ``file_glob`` as they land in the folder ``landing``.

    ``max_files`` caps the files of one micro-batch; left unset, Spark's own
    batch sizing applies, so a backlog is taken in few large batches rather
    than one batch per file.
    """
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{landing.rstrip('/')}/{file_glob}")


def read_ingested_charts(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The table that ``ingest_charts`` fills from files of ``schema``; no rows
    if nothing has landed yet."""
    conformed = conform_feed(spark.createDataFrame([], schema), F.current_timestamp())
    return spark.read.schema(conformed.schema).parquet(table).select(*STREAM_COLUMNS)


def ingest_charts(spark: SparkSession, landing: str, schema: StructType, table: str, checkpoint: str,
                  available_now: bool = True, file_glob: str = "*.parquet", max_files: int | None = None):
    """Conform landed chart files and append each to ``table`` once.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it keeps running and the caller owns the returned query.
    """
    raw = landed_stream(spark, landing, schema, file_glob, max_files)
    conformed = conform_feed(raw, F.current_timestamp())
    writer = (
        conformed.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .partitionBy("collection_date")
        .outputMode("append")
    )
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()


def _write_batch(batch: DataFrame, table: str, batch_id: int) -> None:
    best = dedup_best_record(conform_feed(batch, F.current_timestamp()))
    write_parquet(best, f"{table}/batch_id={batch_id}")


def upsert_best_charts(spark: SparkSession, landing: str, schema: StructType, table: str, checkpoint: str,
                       available_now: bool = True, file_glob: str = "*.parquet", max_files: int | None = None):
    """Maintain ``table`` as the best conformed record per chart key while
    chart files land; restart from ``checkpoint`` without duplicates."""
    raw = landed_stream(spark, landing, schema, file_glob, max_files)
    writer = (
        raw.writeStream.foreachBatch(lambda df, batch_id: _write_batch(df, table, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()


def _best_of_batches(spark: SparkSession, table: str) -> DataFrame:
    return dedup_best_record(spark.read.parquet(table).drop("batch_id", "score"))


def read_best_charts(spark: SparkSession, table: str) -> DataFrame:
    """The maintained table, one row per chart key."""
    best = _best_of_batches(spark, table)
    return best.select(*CHART_KEYS, "points", "chart_rank", "imdb_id", "tmdb_id", "seq", "score")


def compact_best_charts(spark: SparkSession, table: str, compacted: str) -> None:
    """Write the best records of all batches of ``table`` as one batch of the
    new table ``compacted``. The stopped stream can go on with ``compacted``
    and its old checkpoint; ``table`` stays as it is."""
    write_parquet(_best_of_batches(spark, table), f"{compacted}/batch_id=-1")
