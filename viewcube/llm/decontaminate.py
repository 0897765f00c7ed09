"""Find benchmark passages in documents, also when they were reordered.

Greedy string tiling covers a benchmark item with pieces of a document: the
longest common run of words is marked first, then the next longest of what is
left, until no run of a minimum length remains. Moving sentences around does
not change the cover. Candidates come from a join on shared runs of that
minimum length, and only words inside such runs travel to the comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcube.llm.common import stage, unit_doc_id, unit_key
from viewcube.llm.words import portions, runs, word_hashes
from viewcube.sources.tables import read_table

SHORTEST = 5
FILTER_WORDS = 1 << 17  # 64-bit words of the seed filter: 1 MB, whatever the benchmark's size


def _free(marked: np.ndarray, width: int) -> np.ndarray:
    """Start positions of runs without a marked word."""
    total = np.concatenate([[0], np.cumsum(marked)])
    return np.flatnonzero(total[width:] == total[:-width])


def _matches(text: np.ndarray, item: np.ndarray, used: list[np.ndarray], width: int) -> Iterator[tuple[int, int]]:
    """Equal unmarked runs of ``width`` words, found by their Karp-Rabin hashes.

    Runs are paired one by one in order of their position, so wording that
    repeats a thousand times in both does not yield a million pairs. ``used``
    is read again for every pair, as the caller marks the words it takes.
    """
    at_text, at_item = _free(used[0], width), _free(used[1], width)
    hash_text, hash_item = runs(text, width)[at_text], runs(item, width)[at_item]
    order = np.argsort(hash_text, kind="stable")
    low = np.searchsorted(hash_text[order], hash_item, "left")
    high = np.searchsorted(hash_text[order], hash_item, "right")
    following: dict[int, int] = {}  # first text run of each hash that may still be free
    for j, a, b in zip(at_item.tolist(), low.tolist(), high.tolist(), strict=True):
        if a == b or used[1][j] or used[1][j + width - 1]:
            continue
        k = following.get(a, a)
        while k < b and (used[0][at_text[order[k]]] or used[0][at_text[order[k]] + width - 1]):
            k += 1
        following[a] = k
        if k < b:
            yield int(at_text[order[k]]), j


def greedy_tiles(text: np.ndarray, item: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Lengths of the tiles that cover ``item`` with runs of ``text``, longest first.

    A common run of some length contains common runs of every smaller length,
    so a binary search finds the longest one that is left.
    """
    used = [np.zeros(len(text), bool), np.zeros(len(item), bool)]
    tiles, longest = [], min(len(text), len(item))
    while True:
        low, high = shortest - 1, longest
        while low < high:
            middle = (low + high + 1) // 2
            if _has_match(text, item, used, middle):
                low = middle
            else:
                high = middle - 1
        if low < shortest:
            return tiles
        longest = low
        for i, j in _matches(text, item, used, longest):
            used[0][i : i + longest] = used[1][j : j + longest] = True
            tiles.append(longest)


def _has_match(text: np.ndarray, item: np.ndarray, used: list[np.ndarray], width: int) -> bool:
    hashes = [runs(words, width)[_free(marked, width)] for words, marked in zip((text, item), used, strict=True)]
    return bool(np.isin(hashes[1], hashes[0]).any())


def _hash_items(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in portions(batches):
        words = word_hashes(batch["text"])
        seeds = [runs(w, SHORTEST).view(np.int64) for w in words]
        yield pd.DataFrame({"item": batch["item"], "words": [w.view(np.int64) for w in words], "seeds": seeds})


def _seed_filter(items: DataFrame) -> np.ndarray:
    """One bit per seed hash, or-ed together by Spark; at most ``FILTER_WORDS`` rows."""
    seed = items.select(F.explode("seeds").alias("seed"))
    bits = seed.select(
        F.shiftrightunsigned("seed", 6).bitwiseAND(FILTER_WORDS - 1).alias("word"),
        F.call_function("shiftleft", F.lit(1).cast("long"), F.col("seed").bitwiseAND(63).cast("int")).alias("bit"),
    )
    rows = bits.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(FILTER_WORDS, np.int64)
    table[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return table.view(np.uint64)


def _shared_runs(table: np.ndarray):
    """Keep the words that lie in a run which may be a seed; 0 marks a gap."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in portions(batches):
            units, kept, seeds = [], [], []
            for unit, words in zip(batch["unit"], word_hashes(batch["text"]), strict=True):
                hashes = runs(words, SHORTEST)
                bit = table[(hashes >> np.uint64(6)) & np.uint64(FILTER_WORDS - 1)] >> (hashes & np.uint64(63))
                starts = np.flatnonzero(bit & np.uint64(1))
                if not len(starts):
                    continue
                inside = np.zeros(len(words) + 1, bool)
                for i in range(SHORTEST):
                    inside[starts + i] = True
                shown = inside.copy()
                shown[1:] |= inside[:-1]
                units.append(unit)
                kept.append(np.where(inside, np.append(words, np.uint64(0)), np.uint64(0))[shown].view(np.int64))
                seeds.append(np.unique(hashes[starts]).view(np.int64))
            if units:
                yield pd.DataFrame({"unit": units, "text": kept, "seeds": seeds})

    return find


def _tile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        tiles = [
            greedy_tiles(np.asarray(text, np.int64).view(np.uint64), np.asarray(words, np.int64).view(np.uint64))
            for text, words in zip(batch["text"], batch["words"], strict=True)
        ]
        covered = [sum(t) / len(w) for t, w in zip(tiles, batch["words"], strict=True)]
        yield pd.DataFrame({"unit": batch["unit"], "item": batch["item"], "coverage": covered, "tiles": list(map(len, tiles))})


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_coverage: float = 0.6) -> DataFrame:
    """Documents that hold a benchmark item: ``unit``, ``doc_id``, ``item_id``,
    ``coverage`` (share of the item's words in tiles) and ``tiles``.

    One row per document and item at or above ``min_coverage``. Items with
    fewer than five words prove nothing and never match; nor do null texts.
    """
    key = F.xxhash64("item_id", "text")
    known = benchmark.where("text is not null").select("item_id", "text", key.alias("item")).dropDuplicates(["item"])
    items = stage(
        known.select("item", "text").mapInPandas(_hash_items, "item long, words array<long>, seeds array<long>")
        .where(F.size("seeds") > 0),
        "benchmark_items",
    )
    texts = docs.select(unit_key().alias("unit"), "text")
    shared = stage(
        texts.mapInPandas(_shared_runs(_seed_filter(items)), "unit string, text array<long>, seeds array<long>"),
        "shared_runs",
    ).dropDuplicates(["unit"])
    # A tile lies in shared runs, and each place of a run in the item covers five words at most.
    seeds = (
        items.select("item", F.size("words").alias("length"), F.explode("seeds").alias("seed"))
        .groupBy("item", "length", "seed").agg(F.count("*").alias("places"))
    )
    pairs = (
        shared.select("unit", F.explode("seeds").alias("seed"))
        .join(seeds, "seed")
        .groupBy("unit", "item", "length")
        .agg(F.sum("places").alias("common"))
        .where(F.col("common") * SHORTEST >= min_coverage * F.col("length"))
        .select("unit", "item")
    )
    tiled = (
        pairs.join(shared.select("unit", "text"), "unit")
        .join(items.select("item", "words"), "item")
        .mapInPandas(_tile, "unit string, item long, coverage double, tiles int")
        .where(F.col("coverage") >= min_coverage)
    )
    return tiled.join(known.select("item", "item_id"), "item").select(
        "unit", unit_doc_id().alias("doc_id"), "item_id", "coverage", "tiles"
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, min_coverage: float = 0.6) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    found = find_leaks(docs, benchmark, min_coverage).select(F.col("unit").alias("_unit")).distinct()
    return docs.join(stage(found, "leaks"), unit_key() == F.col("_unit"), "left_anti")


def leak_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return find_leaks(docs, read_table(spark, base_dir, "benchmark")).drop("unit")
