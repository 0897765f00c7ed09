"""Link vectors that point almost the same way, by product quantisation.

A coarse quantiser deals all vectors into lists. Within its list a vector is
also kept as a short code: its residual from the list's centre, cut into
subspaces, each replaced by the nearest entry of a codebook. A query visits every
list where a similar vector may lie and adds up table entries for the codes it
meets. The quantisation error of each vector is stored, so these sums rule a
vector out only if it cannot be similar. The rest are compared exactly.

Both quantisers are fitted on ``SAMPLE`` vectors; all vectors are indexed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcube.llm.common import stage
from viewcube.llm.components import connected_components
from viewcube.sources.tables import read_table

SAMPLE = 20_000
LIST_SIZE, MOST_LISTS = 1_500, 2_048
SUBSPACES, ENTRIES = 8, 256
REACH = 3.5  # standard deviations by which a similar vector may lean to another list
MEMBERS, QUERIES = 4_096, 8_192  # most vectors of a list, and queries to it, in one task
VALID = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(embedding, x -> x <> 0)"


def _nearest(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    half = (centers**2).sum(axis=1) / 2
    return np.concatenate([np.zeros(0, int)] + [(part @ centers.T - half).argmax(axis=1) for part in np.array_split(points, len(points) // 4096 + 1)])


def _centers(points: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Lloyd's k-means from evenly spaced points; an empty cluster keeps its center."""
    centers = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(rounds):
        own = _nearest(points, centers)
        size = np.bincount(own, minlength=len(centers))
        sums = np.stack([np.bincount(own, column, len(centers)) for column in points.T], axis=1)
        centers[size > 0] = sums[size > 0] / size[size > 0, None]
    return centers


def _unit(vectors: pd.Series) -> np.ndarray:
    matrix = np.stack(vectors.to_numpy()).astype(float)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)  # so that no square over- or underflows
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass
class Quantiser:
    """Coarse centers, and a codebook for each subspace of the residuals."""

    lists: np.ndarray
    books: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> Quantiser:
        coarse = _centers(sample, lists)
        residuals = sample - coarse[_nearest(sample, coarse)]
        return cls(coarse, [_centers(part, ENTRIES) for part in np.array_split(residuals, min(SUBSPACES, sample.shape[1]), axis=1)])

    def encode(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, code and quantisation error of each vector."""
        home = _nearest(units, self.lists)
        parts = np.array_split(units - self.lists[home], len(self.books), axis=1)
        codes = [_nearest(part, book) for part, book in zip(parts, self.books, strict=True)]
        error = sum(((part - book[code]) ** 2).sum(axis=1) for part, book, code in zip(parts, self.books, codes, strict=True))
        return home, np.stack(codes, axis=1), np.sqrt(error)

    def probes(self, units: np.ndarray, home: np.ndarray, threshold: float) -> np.ndarray:
        """Whether a vector similar to each of ``units`` may lie in each list.

        Such a vector departs from the unit in some direction by the sine of the
        threshold's angle. That shifts the balance of two lists by a normal
        deviate, whose spread follows from the distance of their centers.
        """
        lead = units @ self.lists.T - (self.lists**2).sum(axis=1) / 2
        lead = lead[np.arange(len(units)), home][:, None] - lead
        squares = (self.lists**2).sum(axis=1)
        apart = np.sqrt(np.maximum(squares[:, None] + squares - 2 * self.lists @ self.lists.T, 0))
        return lead <= REACH * np.sqrt((1 - threshold**2) / units.shape[1]) * apart[home] + 1e-12

    def estimates(self, queries: np.ndarray, center: int, codes: np.ndarray) -> np.ndarray:
        """Inner products of ``queries`` with coded vectors of one list, from tables."""
        total = np.repeat((queries @ self.lists[center])[:, None], len(codes), axis=1)
        for part, book, code in zip(np.array_split(queries, len(self.books), axis=1), self.books, codes.T, strict=True):
            total += np.take(part @ book.T, code, axis=1)
        return total


def _index(quantiser: Quantiser, threshold: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                units = _unit(batch["embedding"])
                home, codes, error = quantiser.encode(units)
                probes = [np.flatnonzero(row) for row in quantiser.probes(units, home, threshold)]
                yield batch.assign(home=home, codes=list(codes), error=error, probes=probes)

    return rows


def _roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest node of each component of a graph with edges ``a``-``b``."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        for end in (a, b):
            np.minimum.at(root, before[end], low)
        root = root[root]
        if (root == before).all():
            return root


def _compare(quantiser: Quantiser, threshold: float) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Counts the links between some members of a list and some queries to it.

    A pair may meet in the lists of both ends; the one with the lower number
    then counts it. Within a list, the smaller id counts as the query. Returns a
    row per linked vector, with its links and one vector of its component.
    """

    def links(members: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if members.empty or queries.empty:
            return pd.DataFrame({"node": [], "links": [], "other": []}, dtype="int64")
        here, lists = members["home"].iat[0], len(quantiser.lists)
        units, others = _unit(members["embedding"]), _unit(queries["embedding"])
        codes, error = np.stack(members["codes"].to_numpy()), members["error"].to_numpy()
        ids, asked = members["node"].to_numpy(), queries["node"].to_numpy()
        home = queries["home"].to_numpy()
        lengths = members["probes"].map(len)
        probed = np.repeat(np.arange(len(members)) * lists, lengths) + np.concatenate(members["probes"].to_numpy())
        found = []
        for start in range(0, len(queries), 256):
            part = others[start : start + 256]
            near = quantiser.estimates(part, here, codes) + error >= threshold - 1e-9
            q, x = np.nonzero(near)
            for piece in np.array_split(np.arange(len(q)), len(q) // 200_000 + 1):
                exact = np.einsum("ij,ij->i", part[q[piece]], units[x[piece]]) >= threshold
                found.append(np.stack([q[piece][exact] + start, x[piece][exact]]))
        q, x = np.concatenate(found, axis=1)
        both = np.isin(x * lists + home[q], probed)
        once = np.where(home[q] == here, asked[q] < ids[x], ~both | (here < home[q]))
        q, x = q[once], x[once]
        nodes, place = np.unique(np.concatenate([asked[q], ids[x]]), return_inverse=True)
        a, b = np.split(place, 2)
        count = np.bincount(a, members["copies"].to_numpy()[x], len(nodes)) + np.bincount(b, queries["copies"].to_numpy()[q], len(nodes))
        return pd.DataFrame({"node": nodes, "links": count.astype(np.int64), "other": nodes[_roots(a, b, len(nodes))]})

    return links


def _links(classes: DataFrame, threshold: float) -> DataFrame:
    """``node``, ``links`` and ``other`` of distinct vectors, from every task that linked them."""
    sample = classes.orderBy(F.xxhash64("node"), "node").limit(SAMPLE).select("embedding").toPandas()["embedding"]
    if sample.empty:
        return classes.select("node", F.col("copies").alias("links"), F.col("node").alias("other"))
    lists = min(MOST_LISTS, 1 + classes.count() // LIST_SIZE)
    quantiser = Quantiser.fit(_unit(sample), lists)
    schema = "node long, copies long, embedding array<float>, home int, codes array<int>, error double, probes array<int>"
    index = stage(classes.select("node", "copies", "embedding").mapInPandas(_index(quantiser, threshold), schema), "vector_lists")

    def blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
        return rows.groupBy("list").agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    members = index.withColumn("list", F.col("home"))
    asked = index.select(*[F.col(c).alias(c) for c in ("node", "copies", "embedding", "home", "probes")])  # a side of its own
    queries = asked.withColumn("list", F.explode("probes")).drop("probes")
    sizes = stage(blocks(members, MEMBERS, "m").join(blocks(queries, QUERIES, "q"), "list"), "list_sizes")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in a block of its own side, once for every block of the other."""
        placed = rows.join(sizes, "list").withColumn(f"{own}_block", F.pmod(F.xxhash64("node"), own).cast("int"))
        return placed.withColumn(f"{other}_block", F.explode(F.sequence(F.lit(0), F.col(other) - 1))).drop("m", "q")

    task = ["list", "m_block", "q_block"]
    both = dealt(members, "m", "q").groupBy(*task).cogroup(dealt(queries, "q", "m").groupBy(*task))
    return both.applyInPandas(_compare(quantiser, threshold), "node long, links long, other long")


def similar_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    Two rows are linked if the cosine of their ``embedding``, in double
    precision, is at least ``threshold``. ``component_id`` is the smallest
    ``vec_id`` that links lead to, and ``kept`` marks that row. A vector that is
    null, zero, of another length than most, or holds a null or non-finite
    component has no links. Other columns are ignored. Equal vectors are
    compared once, with their number.
    """
    rows = vectors.select("vec_id", F.when(F.expr(VALID), F.col("embedding").cast("array<float>")).alias("embedding"))
    length = rows.where("embedding is not null").groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").head()
    keys = [F.xxhash64(F.lit(i), "embedding").alias(f"key{i}") for i in (1, 2)]
    fits = F.col("embedding").isNotNull() & (F.size("embedding") == (length["size"] if length else 0))
    usable = rows.where(fits).select("vec_id", "embedding", *keys)
    classes = usable.groupBy("key1", "key2").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.min("embedding").alias("embedding"))
    classes = stage(classes, "distinct_vectors")
    found = stage(_links(classes, threshold), "vector_links")
    roots = connected_components(found.where("node <> other").select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = (
        classes.drop("embedding").join(links, "node", "left").join(roots, "node", "left")
        .select("key1", "key2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("root", "node").alias("root"))
    )
    linked = usable.select("vec_id", "key1", "key2").join(known, ["key1", "key2"]).select("vec_id", "links", "root")
    alone = rows.where(~fits).select("vec_id", F.lit(0).cast("long").alias("links"), F.col("vec_id").alias("root"))
    return linked.unionByName(alone).select(
        "vec_id", F.col("links").alias("n_links"), F.col("root").alias("component_id"), (F.col("vec_id") == F.col("root")).alias("kept")
    )


def vector_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and component of every embedding."""
    return similar_vectors(read_table(spark, base_dir, "embeddings"))
