"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewcube.session import scratch_path

SENT_ROWS = 2_000_000  # keys of documents held by every executor, about 100 bytes each


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    The written table cuts the lineage, so a lost executor repeats nothing
    before it, and its file size tells Spark whether a join may broadcast it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sent_if_few(rows: DataFrame, limit: int = SENT_ROWS) -> DataFrame:
    """``rows`` of a written table, sent to every executor if at most ``limit``.

    Texts joined with them then stay where they are. Spark's own bound is far
    lower than a list of keys may grow before it costs more than moving texts.
    """
    return F.broadcast(rows) if rows.count() <= limit else rows


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def unit_key() -> Column:
    """Key of a document, ``id:text hash``; rows with equal id and text share it."""
    return F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.hex(F.xxhash64(F.coalesce("text", F.lit("")))))


def unit_doc_id(unit: str = "unit") -> Column:
    """The document id inside a key; null if the document has none."""
    return F.split_part(F.col(unit), F.lit(":"), F.lit(1)).try_cast("long")
