"""Group near-duplicate documents by weighted minwise signatures.

Every text is a set of five-word shingles, optionally weighted. A signature comes from darts:
each shingle owns a fixed random scatter of darts over (weight, rank), and
those that land below its weight belong to the text. Each dart carries a
coordinate, and the earliest dart per coordinate enters the signature. One
scatter thus fills all coordinates, instead of one hash per coordinate.

Signatures are cut into bands, and texts that share a band may be similar.
A bucket does not expand into all pairs: its texts are compared with its most
central one, then with a few other members. At last, members that no chain of
links joins are compared block by block inside tasks. These blocks hold bitmaps
of the shingles, which rule out most pairs for certain; only the others become
rows and are compared exactly. So a link is missed only where two similar texts
share no band at all (one pair in 2,000 at a similarity of 0.8).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcube.llm.common import sent_if_few, stage, unit_doc_id, unit_key
from viewcube.llm.components import connected_components
from viewcube.llm.words import STEP, mix, portions, shingle_set, word_hashes
from viewcube.sources.tables import read_table

BANDS, ROWS = 32, 7
MATES = 3
FIRST_RANK = 1 / 16
TOGETHER = 256  # texts sketched at once; bounds the memory of a task
BLOCK_TEXTS, BLOCK_BYTES = 1000, 1 << 22  # bitmaps that a task compares with as many others


@lru_cache(maxsize=256)
def _poisson(area: float) -> np.ndarray:
    """Cumulative probabilities of the number of darts in a region."""
    n = np.arange(1, int(area + 12 * area**0.5 + 12))
    return np.exp(np.logaddexp.accumulate(np.concatenate([[0.0], np.cumsum(np.log(area / n))]) - area))


def _unit_interval(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(11)) * 2.0**-53


def _darts(elements: np.ndarray, weights: np.ndarray, top: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rank, identity and element of all darts below the weights and top ranks.

    The plane is cut into regions that double in size. A region's darts follow
    from its element alone, so equal elements throw equal darts in every text.
    """
    found = []
    low_w, high_w, layer = 0.0, 1.0, 0
    while low_w < weights.max():
        low_r, high_r, ring = 0.0, FIRST_RANK, 0
        while low_r < top.max():
            own = np.flatnonzero((weights > low_w) & (top > low_r))
            seed = mix(elements[own] + np.uint64(int(STEP) * (1 + ring + 64 * layer) % 2**64))
            darts = np.searchsorted(_poisson((high_w - low_w) * (high_r - low_r)), _unit_interval(seed))
            at = np.repeat(np.arange(len(own)), darts)
            nth = np.arange(len(at)) - np.repeat(np.cumsum(darts) - darts, darts)
            dart = mix(seed[at] + STEP * (nth + 1).astype(np.uint64))
            rank = low_r + (high_r - low_r) * _unit_interval(dart)
            height = low_w + (high_w - low_w) * _unit_interval(mix(dart + STEP))
            at = own[at]
            kept = (height < weights[at]) & (rank < top[at])
            found.append((rank[kept], dart[kept], at[kept]))
            low_r, high_r, ring = high_r, 2 * high_r, ring + 1
        low_w, high_w, layer = high_w, 2 * high_w, layer + 1
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def signatures(sets: list[np.ndarray], weights: list[np.ndarray] | None = None, size: int = BANDS * ROWS) -> np.ndarray:
    """Weighted minwise signatures, one row per set: two sets agree in a
    coordinate with the probability of their weighted Jaccard similarity. No
    set may be empty. Without ``weights`` every element weighs 1."""
    weights = [np.ones(len(s)) for s in sets] if weights is None else weights
    result, wanted = np.zeros((len(sets), size), np.uint64), size * (np.log(size) + 2)
    left = np.arange(len(sets))
    while len(left):
        owner = np.repeat(np.arange(len(left)), [len(sets[i]) for i in left])
        top = np.array([wanted / weights[i].sum() for i in left])
        rank, name, at = _darts(np.concatenate([sets[i] for i in left]), np.concatenate([weights[i] for i in left]), top[owner])
        slot = owner[at] * size + (name % np.uint64(size)).astype(int)
        order = np.argsort(rank)[::-1]
        earliest = np.full(len(left) * size, -1)
        earliest[slot[order]] = order  # the last write, of the smallest rank, stays
        earliest = earliest.reshape(-1, size)
        full = earliest.min(axis=1) >= 0
        result[left[full]] = name[earliest[full]]
        left, wanted = left[~full], 2 * wanted
    return result


def band_hashes(names: np.ndarray) -> np.ndarray:
    """One hash per band of each signature; equal hashes mean the same band."""
    bands = names.reshape(-1, BANDS, ROWS)
    total = np.tile(np.arange(BANDS, dtype=np.uint64), (len(bands), 1))
    for row in range(ROWS):
        total = mix((total + STEP) ^ bands[:, :, row])
    return total.view(np.int64)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in portions(batches, TOGETHER):
        sets = [shingle_set(words) for words in word_hashes(part["text"])]
        bands = np.full(len(part), None, object)
        filled = [i for i, s in enumerate(sets) if len(s)]
        for i, row in zip(filled, band_hashes(signatures([sets[i] for i in filled])), strict=True):
            bands[i] = row
        yield pd.DataFrame({"unit": part["unit"], "bands": bands})


def _shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in portions(batches, TOGETHER):
        sets = [shingle_set(words) for words in word_hashes(batch["text"])]
        yield pd.DataFrame(
            {"node": batch["node"], "shingles": [s.view(np.int64) for s in sets], "total": [len(s) for s in sets], "bits": [bitmap(s) for s in sets]}
        )


def bitmap(shingles: np.ndarray) -> bytes:
    """A bit per hash value, 8 to 16 times as many bits as shingles. The size is
    a power of two, so a larger bitmap folds to the size of a smaller one."""
    size = max(64, 1 << (8 * len(shingles) - 1).bit_length()) if len(shingles) else 64
    flags = np.zeros(size, bool)
    flags[(shingles & np.uint64(size - 1)).astype(np.int64)] = True
    return np.packbits(flags, bitorder="little").tobytes()


def _folded(bits: Iterable[bytes], size: int) -> np.ndarray:
    """One row of 64-bit words per bitmap, each folded to ``size`` bytes."""
    return np.stack([np.bitwise_or.reduce(np.frombuffer(b, np.uint64).reshape(-1, size // 8), axis=0) for b in bits])


def _can_match(one: np.ndarray, total: int, others: np.ndarray, totals: np.ndarray, threshold: float) -> np.ndarray:
    """Whether texts can be similar, judged by bitmaps of equal size.

    Each bit that only one text has stands for a shingle that the other lacks.
    This bounds the common shingles from above, so no similar pair is refused.
    """
    both = np.bitwise_count(others & one).sum(axis=1, dtype=np.int64)
    own = total - (int(np.bitwise_count(one).sum()) - both)
    common = np.minimum(own, totals - (np.bitwise_count(others).sum(axis=1, dtype=np.int64) - both))
    return common >= threshold * (total + totals - common) - 1e-9


def _promising(pairs: DataFrame, shingles: DataFrame, threshold: float) -> DataFrame:
    """``pairs`` without those whose bitmaps rule out a similarity of ``threshold``."""

    @F.pandas_udf("boolean")
    def can_match(bits: pd.Series, total: pd.Series, other: pd.Series, other_total: pd.Series) -> pd.Series:
        found = []
        for a, n, b, m in zip(bits, total, other, other_total, strict=True):
            size = min(len(a), len(b))
            found.append(_can_match(_folded([a], size)[0], n, _folded([b], size), np.array([m]), threshold)[0])
        return pd.Series(found, dtype=bool)

    near = shingles.select("node", "total", "bits")
    far = near.toDF("center", "other_total", "other")
    return pairs.join(near, "node").join(far, "center").where(can_match("bits", "total", "other", "other_total")).select("node", "center")


def similar_pairs(pairs: DataFrame, shingles: DataFrame, threshold: float) -> DataFrame:
    """``pairs`` (``node``, ``center``) whose exact Jaccard similarity reaches
    ``threshold``. A center with many partners is dealt over many tasks."""
    parts = pairs.groupBy("center").agg(F.ceil(F.count("*") / 2000).cast("int").alias("parts"))
    centers = (
        parts.join(shingles.withColumnRenamed("node", "center"), "center")
        .select("center", F.col("shingles").alias("other"), F.explode(F.sequence(F.lit(1), "parts")).alias("part"), "parts")
    )
    dealt = pairs.join(parts, "center").select("node", "center", (F.pmod(F.hash("node"), "parts") + 1).alias("part"))
    common = F.size(F.array_intersect("shingles", "other"))
    return (
        dealt.join(centers.drop("parts"), ["center", "part"])
        .join(shingles, "node")
        .where(common >= threshold * (F.size("shingles") + F.size("other") - common) - 1e-9)
        .select("node", "center")
    )


def _few_pairs(pairs: DataFrame, shingles: DataFrame, threshold: float) -> DataFrame:
    """``similar_pairs`` for pairs that name few of the texts: only these are shuffled."""
    ends = pairs.select("node").union(pairs.select("center"))
    return stage(similar_pairs(pairs, shingles.join(ends, "node", "left_semi").select("node", "shingles"), threshold), "links")


def _centers(members: DataFrame, bucket: list[str]) -> DataFrame:
    """The member of each bucket with the highest degree."""
    top = members.groupBy(bucket).agg(F.max(F.struct("degree", "node", "root")).alias("top"))
    return top.select(*bucket, F.col("top.node").alias("center"), F.col("top.root").alias("center_root"))


def _apart(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members of the buckets that still hold several components."""
    rooted = members.drop("root").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    ends = rooted.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    kept = rooted.join(ends.select("bucket"), "bucket", "left_semi")
    return stage(kept.select("bucket", "node", "degree", "root"), "open_members")


def _matches_in_block(texts: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Pairs of different components whose bitmaps allow a similarity of ``threshold``.

    ``texts`` holds one part of a bucket, compared with itself, or two, compared
    with each other.
    """
    texts = texts.sort_values("total", ignore_index=True)
    sizes, totals = texts["bits"].str.len().to_numpy(), texts["total"].to_numpy()
    nodes, roots, parts = (texts[c].to_numpy() for c in ("node", "root", "part"))
    across = parts.min() != parts.max()
    found, partners = [], np.zeros(len(texts), int)
    for size in np.unique(sizes):
        first, last = np.searchsorted(sizes, [size, size + 1])
        end = np.searchsorted(totals, totals[last - 1] / threshold + 1e-6, "right")
        rows = _folded(texts["bits"].iloc[first:end], size)
        for i in range(first, last):
            stop = np.searchsorted(totals, totals[i] / threshold + 1e-6, "right")
            later = np.arange(i + 1, stop)
            later = later[(roots[later] != roots[i]) & ((parts[later] != parts[i]) | (not across))]
            later = later[_can_match(rows[i - first], totals[i], rows[later - first], totals[later], threshold)]
            found.append(nodes[later])
            partners[i] = len(later)
    return pd.DataFrame({"node": np.concatenate(found), "center": np.repeat(nodes, partners)})


def _unjoined_pairs(members: DataFrame, shingles: DataFrame, threshold: float) -> DataFrame:
    """All pairs that share a bucket but no component and can still be similar.

    A bucket is dealt into parts of bounded size, and every two parts meet in
    one task. Only promising pairs leave it.
    """
    known = stage(members.select("bucket", "node", "root").join(shingles.select("node", "total", "bits"), "node"), "open_bitmaps")
    load = F.greatest(F.count("*") / BLOCK_TEXTS, F.sum(F.octet_length("bits")) / BLOCK_BYTES)
    parts = known.groupBy("bucket").agg(F.ceil(load).cast("int").alias("parts"))
    dealt = known.join(parts, "bucket").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = met.select("bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "node", "root", "total", "bits")

    def compare(texts: pd.DataFrame) -> pd.DataFrame:
        return _matches_in_block(texts, threshold)

    pairs = met.groupBy("bucket", "low", "high").applyInPandas(compare, "node long, center long")
    return pairs.select(F.least("node", "center").alias("node"), F.greatest("node", "center").alias("center")).distinct()


def _rooted(docs: DataFrame, threshold: float) -> DataFrame:
    """``unit``, ``doc_id`` and ``root`` of every row; a class shares its root."""
    texts = docs.select("doc_id", unit_key().alias("unit"), F.coalesce("text", F.lit("")).alias("text"))
    sketch = texts.select("unit", "text").mapInPandas(_sketch, "unit string, bands array<long>")
    plain = F.xxhash64(F.split_part("unit", F.lit(":"), F.lit(2)))
    sketch = stage(
        sketch.withColumn("node", F.when(F.col("bands").isNull(), plain).otherwise(F.xxhash64("bands")))
        .withColumn("doc_id", unit_doc_id()),
        "sketches",
    )
    nodes = sketch.groupBy("node").agg(F.min("unit").alias("unit"), F.min("bands").alias("bands"))
    banded = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stage(banded.join(shared, "bucket"), "buckets")
    central = members.groupBy("node").agg(F.sum("size").alias("degree"))
    open_members = stage(members.join(central, "node").select("bucket", "node", "degree", F.col("node").alias("root")), "open_members")

    wanted = central.select("node").join(nodes.select("node", "unit"), "node")
    wanted = sent_if_few(stage(wanted, "compared_texts").withColumnRenamed("unit", "_unit"))
    chosen = texts.join(wanted, F.col("unit") == F.col("_unit")).select("node", "text").dropDuplicates(["node"])
    shingles = stage(chosen.mapInPandas(_shingles, "node long, shingles array<long>, total long, bits binary"), "shingles")

    # First every text meets one center, that of its largest bucket, which joins
    # most groups. What is still apart then meets a few other members of each of
    # its buckets. Few texts are left for the comparison with all others.
    largest = members.groupBy("node").agg(F.max(F.struct("size", "bucket")).alias("b")).select("node", "b.bucket")
    pairs = largest.join(_centers(open_members, ["bucket"]), "bucket").where("node <> center").select("node", "center")
    links = stage(similar_pairs(pairs, shingles, threshold), "links")
    open_members = _apart(open_members, connected_components(links.toDF("a", "b")))
    turns = F.explode(F.sequence(F.lit(1), F.lit(MATES)))
    mates = open_members.select("*", turns.alias("turn")).withColumn("degree", F.xxhash64("turn", "bucket", "node"))
    bucket = ["turn", "bucket"]
    met = mates.join(_centers(mates, bucket), bucket).where("root <> center_root").select("node", "center").distinct()
    met = stage(_promising(met, shingles, threshold), "promising_pairs")
    links = links.unionByName(_few_pairs(met, shingles, threshold))
    roots = connected_components(links.toDF("a", "b"))
    rest = stage(_unjoined_pairs(_apart(open_members, roots), shingles, threshold), "unjoined_pairs")
    last = _few_pairs(rest, shingles, threshold)
    if not last.isEmpty():
        roots = connected_components(links.unionByName(last).toDF("a", "b"))
    groups = sketch.select("node", "unit", "doc_id")
    joined = groups.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    return stage(joined.select("unit", "doc_id", "root"), "near_duplicate_roots")


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``unit``, ``doc_id`` and ``class_id`` of every document.

    Documents belong to one class when a chain of pairs with a Jaccard
    similarity of at least ``threshold`` joins them; ``class_id`` is the
    smallest ``doc_id`` of the class. Texts without words are classed by equal
    text, and a null text counts as empty. Rows with equal id and text are one
    document. Documents without an id have a null class if all of it has none.
    """
    joined = _rooted(docs, threshold)
    classes = joined.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return joined.join(classes, "root").select("unit", "doc_id", "class_id")


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row of each class: that with the smallest id, then
    the smallest text hash. Rows without an id stay only if all of it has none."""
    units = _rooted(docs, threshold).groupBy("root", "unit", "doc_id").agg(F.count("*").alias("rows"))
    units = stage(units, "near_duplicate_units")
    first = units.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "unit"))["unit"].alias("first"))
    spare = units.join(first, "root").where("unit <> first").select(F.col("unit").alias("_unit"))
    kept = docs.join(sent_if_few(stage(spare, "near_duplicates")), unit_key() == F.col("_unit"), "left_anti")
    repeated = stage(units.where("rows > 1").select(F.col("unit").alias("_unit")), "repeated_rows")
    if repeated.isEmpty():
        return kept
    repeated = sent_if_few(repeated)
    once = kept.join(repeated, unit_key() == F.col("_unit")).dropDuplicates(["_unit"]).drop("_unit")
    return kept.join(repeated, unit_key() == F.col("_unit"), "left_anti").unionByName(once)


def near_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, base_dir, "documents").select("doc_id", "text")).drop("unit")
