"""Drop lines that an earlier document already holds.

Line hashes are range-partitioned with document and position as secondary
sort keys, so one very common line spreads over many tasks. Each task streams
its sorted rows and compares them with the first document seen for the line;
a table with at most two rows per partition carries first documents across
partition borders. Only positions of dropped lines leave the job, packed as runs: the
run-length form of a keep bitmap. Texts never travel with the hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewcube.llm.common import lower_ascii, stage
from viewcube.sources.tables import read_table

LINE_SPACE = " \t\n\x0b\f\r"


def split_lines(text: Column) -> Column:
    """Lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def dropped_line_runs(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Per document that loses lines: ``doc_id``, ``text_tag`` and ``drop_runs``.

    ``drop_runs`` lists the first and last position (from 0) of each run of
    dropped lines. ``text_tag`` is a hash of the text, so that two rows that
    share an id keep their own positions. Lines are compared without outer
    white space and without regard to A-Z case; keys shorter than
    ``min_length`` code points never drop. Rows without an id take no part.
    """
    line = F.col("line")
    keyed = (
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", F.hash("text").alias("text_tag"), F.posexplode(split_lines(F.col("text"))).alias("pos", "line"))
        .select("doc_id", "text_tag", "pos", lower_ascii(F.btrim(line, F.lit(LINE_SPACE))).alias("key"))
        .where(F.length("key") >= min_length)
        .select(F.xxhash64("key").alias("h1"), F.hash("key").alias("h2"), "doc_id", "text_tag", "pos")
    )
    order = ["h1", "h2", "doc_id", "pos"]
    ranged = stage(
        keyed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()),
        "line_hashes",
    )
    key = F.struct("h1", "h2")
    ends = ranged.groupBy("part").agg(F.array(F.min(key), F.max(key)).alias("ends"))
    border = (
        ends.select("part", F.explode(F.array_distinct("ends")).alias("end"))
        .groupBy("end.h1", "end.h2")
        .agg(F.count("*").alias("parts"))
        .where("parts > 1")
        .select("h1", "h2")
    )
    carried = (
        ranged.join(F.broadcast(border), ["h1", "h2"], "left_semi").groupBy("h1", "h2").agg(F.min("doc_id").alias("carried"))
    )
    seen = Window.partitionBy("part", "h1", "h2").orderBy("doc_id", "pos")
    dropped = (
        ranged.repartition("part")
        .withColumn("first_doc", F.first("doc_id").over(seen))
        .join(F.broadcast(carried), ["h1", "h2"], "left")
        .where(F.col("doc_id") > F.least("first_doc", "carried"))
    )
    runs = dropped.groupBy("doc_id", "text_tag").agg(F.array_sort(F.collect_set("pos")).alias("at"))
    first = F.expr("filter(at, (p, i) -> i = 0 or p - at[greatest(i - 1, 0)] > 1)")
    last = F.expr("filter(at, (p, i) -> i = size(at) - 1 or at[least(i + 1, size(at) - 1)] - p > 1)")
    return runs.select(
        "doc_id", "text_tag", F.arrays_zip(first.alias("first"), last.alias("last")).alias("drop_runs")
    )


def drop_repeated_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, plus ``n_lines``
    (before dropping), ``n_dropped`` and ``drop_runs``.

    A line that several documents hold stays only in the one with the
    smallest ``doc_id``. Every row of ``docs`` stays, also when all of its
    lines go (its text is then empty); a null text becomes empty.
    """
    runs = stage(dropped_line_runs(docs, min_length), "dropped_lines").select(
        F.col("doc_id").alias("_doc"), F.col("text_tag").alias("_tag"), F.col("drop_runs").alias("_runs")
    )
    joined = docs.join(runs, (F.col("doc_id") == F.col("_doc")) & (F.hash("text") == F.col("_tag")), "left")
    kept = F.expr(
        """flatten(transform(sequence(0, size(_runs)), i -> slice(
               _lines,
               if(i = 0, 0, _runs[greatest(i - 1, 0)].last + 1) + 1,
               if(i = size(_runs), size(_lines), _runs[least(i, size(_runs) - 1)].first)
                 - if(i = 0, 0, _runs[greatest(i - 1, 0)].last + 1))))"""
    )
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = F.coalesce(F.expr("aggregate(_runs, 0L, (n, r) -> n + r.last - r.first + 1)"), F.lit(0).cast("long"))
    return joined.withColumn("_lines", split_lines(F.col("text"))).select(
        *[F.when(F.col("_runs").isNull(), text).otherwise(F.array_join(kept, "\n")).alias("text") if c == "text"
          else F.col(f"`{c}`") for c in docs.columns if c not in ("n_lines", "n_dropped", "drop_runs")],
        F.size("_lines").cast("long").alias("n_lines"),
        counted.alias("n_dropped"),
        F.col("_runs").alias("drop_runs"),
    )


def repeated_line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: lines before, lines dropped and a digest of what stays."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"), "drop_runs"
    )
