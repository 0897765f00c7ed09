"""Mix sources to target weights by balanced sampling.

Each source gets a target number of words. Every document first gets the
whole copies that its source's rate implies; the fraction left over becomes an
inclusion probability. The cube method then decides who gets one more copy:
probabilities move inside the null space of the balancing constraints (words
and documents of the source), so both totals stay fixed until all but a few
documents are decided. Blocks of bounded size do this in parallel, and the
undecided documents of all blocks meet in the next pass, until one block per
source is left, whose last few documents land at random.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewcube.llm.common import stage, unit_key
from viewcube.sources.tables import read_table

BLOCK_ROWS = 2_000
WORD = r"[^\x20\x09-\x0D]+"
EPS = 1e-9


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_rate: float) -> DataFrame:
    """Target words per source from its total size.

    ``sizes`` holds one row per source (``source``, ``source_size``). Sources
    take ``weights`` in code-point order, null last, repeating. Together they
    get ``share`` of all words. No source gets more than ``max_rate`` times
    its size: what lies above is shared again among the others by weight.
    That has a closed form: order sources by size per weight; the smallest
    ones are full, and the rest split what remains in proportion.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((rank - 1) % len(weights) + 1).cast("int"))
    weighed = sizes.withColumn("weight", weight).withColumn("cap", max_rate * F.col("source_size"))
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    after = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (
        weighed.withColumn("total", share * F.sum("source_size").over(everything))
        .withColumn("left", F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(after))
        .withColumn("level", F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")))
        .withColumn("level", F.max("level").over(everything))
    )
    target = F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    return level.select("source", "source_size", target.alias("target"))


def flight(prob: np.ndarray, balance: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Cube-method flight: move ``prob`` until few entries lie between 0 and 1.

    ``balance`` has one row per constraint. A window of one more row than
    there are constraints always has a null-space direction; a random step
    along it keeps every constraint and decides at least one entry.
    """
    prob = prob.copy()
    width = len(balance) + 1
    open_rows = [int(i) for i in np.flatnonzero((prob > EPS) & (prob < 1 - EPS))][::-1]
    window: list[int] = []
    while True:
        while len(window) < width and open_rows:
            window.append(open_rows.pop())
        if len(window) < width:
            return prob
        move = np.linalg.svd(balance[:, window])[2][-1]
        p = prob[window]
        with np.errstate(divide="ignore", invalid="ignore"):
            up = np.where(move > EPS, (1 - p) / move, np.where(move < -EPS, -p / move, np.inf)).min()
            down = np.where(move > EPS, p / move, np.where(move < -EPS, (p - 1) / move, np.inf)).min()
        p = p + up * move if rng.random() * (up + down) < down else p - down * move
        p[p < EPS], p[p > 1 - EPS] = 0.0, 1.0
        prob[window] = p
        window = [i for i, x in zip(window, p, strict=True) if 0 < x < 1]


def _decide(last: bool, seed: int):
    """The flight of one block; the last pass of a source also lands it."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block[["source", "unit", "size", "prob"]].sort_values("unit", ignore_index=True)
        prob, size = block["prob"].to_numpy(float), block["size"].to_numpy(float)
        rng = np.random.default_rng([seed, len(block), int(size.sum()) % 2**32])
        rows = np.vstack([size / max(size.max(), 1.0), np.ones(len(block))])
        prob = flight(prob, rows, rng)
        if last:
            prob = flight(prob, rows[:1], rng)
            prob = np.where((prob > 0) & (prob < 1), rng.random(len(prob)) < prob, prob)
        return block.assign(prob=prob.astype(float))

    return run


def balanced_extra(units: DataFrame, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Choose ``extra`` (0 or 1) per row by the cube method, per source.

    ``units`` holds ``source``, ``unit`` (text key), ``size`` and ``prob`` in
    [0, 1]. A block never holds many more than ``block_rows`` rows, whatever a
    source's share. The same rows and seed give the same choice.
    """
    schema = "source string, unit string, size long, prob double"
    rows, decided = units.select("source", "unit", "size", "prob"), None
    while True:
        counts = rows.groupBy(F.col("source").alias("_source")).agg(F.count("*").alias("n"))
        counts = counts.select("_source", F.ceil(F.col("n") / block_rows).alias("blocks"))
        last = counts.agg(F.coalesce(F.max("blocks"), F.lit(0))).first()[0] <= 1
        moved = stage(
            rows.join(counts, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "unit"), F.col("blocks")))
            .groupBy("source", "block")
            .applyInPandas(_decide(last, seed), schema),
            "mix_pass",
        )
        done = moved.where("prob = 0 or prob = 1")
        decided = done if decided is None else decided.unionByName(done)
        if last:
            return decided.select("source", "unit", F.col("prob").cast("long").alias("extra"))
        rows = moved.where("prob > 0 and prob < 1")


def _decided(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    max_rate: float = 2.0,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The columns of :func:`plan_mix`, once for all equal ``rows``."""
    sized = stage(
        docs.select("doc_id", "source", unit_key().alias("unit"), word_count(F.col("text")).alias("size"))
        .groupBy("doc_id", "source", "unit", "size")
        .agg(F.count("*").alias("rows")),
        "mix_sizes",
    )
    totals = sized.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    targets = stage(source_targets(totals, weights, share, max_rate), "mix_targets").withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rated = (
        sized.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumn("whole", F.floor(rate))
        .withColumn("prob", rate - F.floor(rate))
    )
    units = rated.select("source", "unit", (F.col("size") * F.col("rows")).alias("size"), "prob")
    extra = balanced_extra(units, seed, block_rows).toDF("_source", "_unit", "extra")
    return rated.join(extra, (F.col("unit") == F.col("_unit")) & F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "unit", "size", "source_size", "target", (F.col("whole") + F.col("extra")).alias("copies"), "rows"
    )


def plan_mix(docs: DataFrame, **options) -> DataFrame:
    """One row per row of ``docs`` with the number of ``copies`` the mix takes.

    Columns: ``doc_id``, ``source``, ``unit`` (key of the document's rows),
    ``size`` (words), ``source_size``, ``target`` and ``copies``. Equal rows
    share one decision. Documents without words belong to the mix with size 0.
    No rows give no rows. ``options`` are ``weights``, ``share``, ``max_rate``,
    ``seed`` and ``block_rows``.
    """
    decided = _decided(docs, **options)
    each = F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))).alias("row")
    return decided.select("*", each).drop("rows", "row")


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` repeated or left out as :func:`plan_mix` decides; ``copy``
    numbers the copies of a document from 1."""
    copies = _decided(docs, **options).where("copies > 0").select("source", "unit", "copies")
    copies = stage(copies.toDF("_source", "_unit", "_copies"), "mix_copies")
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "copy"]
    same = (unit_key() == F.col("_unit")) & F.col("source").eqNullSafe(F.col("_source"))
    return docs.join(copies, same).select(
        *kept, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("copy")
    )


def source_mix_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words the 3-1-2 source mix takes of every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", "text")
    return plan_mix(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
