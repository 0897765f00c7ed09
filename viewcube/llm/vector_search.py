"""Exact top-k search by inner product over a paged metric tree.

Vectors get one more coordinate that makes them equally long. The largest
inner products are then the smallest distances, and distances obey the triangle
inequality. The tree's root holds routing vectors with covering radii. Its
pages hold the vectors nearest to one routing vector, ordered by their stored distance to it.

Every query first searches the page nearest to it. The k-th score found
there bounds the rest: whole branches fall away by covering radius, and inside
a page only vectors whose stored distance fits are compared. Pages and query
blocks have bounded sizes, however many vectors are alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewcube.llm.common import stage
from viewcube.sources.tables import read_table

ROUTES = 64
PAGE_ROWS = 1024
BLOCK_ROWS = 512
SLACK = 1e-6
NO_BOUND = -(2**62)
PAGE = "route int, radius double, ids binary, parents binary, vectors binary"
BLOCK = "query_ids binary, queries binary, bounds binary"


def whole_vectors(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``v``, the components times ``scale`` rounded down.

    Vectors that are null, empty or hold a null or non-finite component take
    no part; shorter vectors are filled up with zeros.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.where("vec_id is not null and embedding is not null").where((F.size("embedding") > 0) & finite)
    sizes = good.agg(F.max(F.size("embedding"))).first()[0] or 0
    return good.select("vec_id", F.concat(whole, F.array_repeat(F.lit(0).cast("long"), F.lit(sizes) - F.size(whole))).alias("v"))


def _lift(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Add the coordinate that makes every vector ``longest`` long (squared)."""
    vectors = vectors.astype(float)
    return np.column_stack([vectors, np.sqrt(np.maximum(longest - (vectors**2).sum(axis=1), 0.0))])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1)[None, :] - 2 * a @ b.T
    return np.sqrt(np.maximum(square, 0.0))


def _query_space(queries: np.ndarray) -> np.ndarray:
    return np.column_stack([queries.astype(float), np.zeros(len(queries))])


def _route(routes: np.ndarray, longest: float, queries: bool):
    """Attach the nearest routing vector and the distance to it."""

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                own = np.stack(batch["v"].to_numpy())
                far = _distances(_query_space(own) if queries else _lift(own, longest), routes)
                yield batch.assign(route=far.argmin(axis=1).astype(np.int32), parent=far.min(axis=1))

    return assign


def _page(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values(["parent", "vec_id"])
    return pd.DataFrame(
        {
            "route": group["route"].iloc[:1], "radius": group["parent"].max(), "ids": _packed(group["vec_id"], np.int64),
            "parents": _packed(group["parent"], float), "vectors": _packed(group["v"], np.int64),
        }
    )


def _block(group: pd.DataFrame) -> pd.DataFrame:
    columns = {"query_ids": "vec_id", "queries": "v", "bounds": "bound"}
    block = {name: [_packed(group[c], np.int64)] for name, c in columns.items()}
    return pd.DataFrame({"route": group["route"].iloc[:1].to_list(), **block})


def _packed(column: pd.Series, kind: type) -> bytes:
    return np.stack(column.to_numpy()).astype(kind).tobytes()


def _grouped(rows: DataFrame, size: int, pack, schema: str) -> DataFrame:
    """Pack routed vectors into groups of about ``size``, however many share a route."""
    counts = rows.groupBy("route").agg(F.ceil(F.count("*") / size).alias("parts"))
    dealt = rows.join(counts, "route").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
    return dealt.drop("parts").groupBy("route", "part").applyInPandas(pack, schema)


def _search(k: int, routes: np.ndarray, longest: float):
    """Search one page for each query of one block: the ``k`` best scores that
    reach the bound of the query."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, parents = np.frombuffer(row.ids, np.int64), np.frombuffer(row.parents)
                vectors = np.frombuffer(row.vectors, np.int64).reshape(len(ids), -1)
                query_ids = np.frombuffer(row.query_ids, np.int64)
                queries = np.frombuffer(row.queries, np.int64).reshape(len(query_ids), -1)
                bound = np.frombuffer(row.bounds, np.int64)
                if longest < 2**52:  # products of floats are exact, and fast
                    vectors, queries = vectors.astype(float), queries.astype(float)
                away = _distances(_query_space(queries), routes[row.route][None, :])[:, 0]
                reach = _reach((queries.astype(float) ** 2).sum(axis=1), bound, longest)
                low, high = np.searchsorted(parents, away - reach), np.searchsorted(parents, away + reach, "right")
                found = []
                for q in np.flatnonzero(low < high):
                    near = slice(low[q], high[q])
                    score = (vectors[near] @ queries[q]).astype(np.int64)
                    kept = np.flatnonzero((score >= bound[q]) & (ids[near] != query_ids[q]))
                    best = kept[np.lexsort((ids[near][kept], -score[kept]))[:k]]
                    found.append((np.full(len(best), query_ids[q]), ids[near][best], score[best]))
                if found:
                    yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return run


def _reach(square: np.ndarray, bound: np.ndarray, longest: float) -> np.ndarray:
    """Largest distance at which a vector can still reach the score ``bound``."""
    return np.sqrt(np.maximum(square + longest - 2.0 * bound, 0.0)) * (1 + SLACK) + SLACK * (1 + longest**0.5)


def _branches(routes: np.ndarray, radii: np.ndarray, longest: float):
    """The branches that hold candidates for a block, with the queries concerned."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, bound = np.frombuffer(row.query_ids, np.int64), np.frombuffer(row.bounds, np.int64)
                queries = np.frombuffer(row.queries, np.int64).reshape(len(ids), -1)
                away = _distances(_query_space(queries), routes)
                reach = _reach((queries.astype(float) ** 2).sum(axis=1), bound, longest)
                needed = away - radii[None, :] <= reach[:, None]
                order = np.argsort((away - radii[None, :]).min(axis=0))
                rows = [(r, needed[:, r]) for r in order if radii[r] >= 0 and needed[:, r].any()]
                yield pd.DataFrame(
                    {
                        "route": [r for r, _ in rows],
                        "query_ids": [ids[m].tobytes() for _, m in rows],
                        "queries": [queries[m].tobytes() for _, m in rows],
                        "bounds": [bound[m].tobytes() for _, m in rows],
                    }
                )

    return run


def top_matches(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k``
    vectors with the largest inner product for every query.

    ``vectors`` holds ``vec_id`` and integer vectors ``v``; ``is_query`` picks
    the queries among them. A query is no match of itself. Ties go to the
    smaller ``vec_id``. With fewer candidates than ``k`` all are returned; repeated ids count once.
    """
    spark = vectors.sparkSession
    own = stage(vectors.dropDuplicates(["vec_id"]), "vectors")
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    longest = own.agg(F.max(square)).first()[0] or 0.0
    sample = own.orderBy(F.xxhash64("vec_id"), "vec_id").limit(ROUTES).collect()
    result = "query_id long, vec_id long, score long"
    if not sample:
        return spark.createDataFrame([], result).select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    routes = _lift(np.array([row["v"] for row in sample]), longest)
    routed = "vec_id long, v array<long>, route int, parent double"
    pages = stage(_grouped(own.mapInPandas(_route(routes, longest, False), routed), PAGE_ROWS, _page, PAGE), "pages")
    radii = np.full(len(routes), -1.0)
    for row in pages.groupBy("route").agg(F.max("radius").alias("radius")).collect():
        radii[row["route"]] = row["radius"]

    queries = stage(own.where(is_query).mapInPandas(_route(routes, longest, True), routed), "queries")
    search = _search(k, routes, longest)
    home = pages.groupBy("route").agg(F.max_by(F.struct("ids", "parents", "vectors"), F.length("ids")).alias("page"))
    open_blocks = _grouped(queries.withColumn("bound", F.lit(NO_BOUND)), BLOCK_ROWS, _block, f"route int, {BLOCK}")
    first = open_blocks.join(home.select("route", "page.*"), "route").mapInPandas(search, result)
    bounds = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least"))
    bounds = stage(bounds, "bounds").withColumnRenamed("query_id", "vec_id")
    bound = F.when(F.col("n") >= k, F.col("least")).otherwise(F.lit(NO_BOUND))
    blocks = _grouped(
        queries.join(bounds, "vec_id", "left").select("vec_id", "v", "route", bound.alias("bound")), BLOCK_ROWS, _block, f"route int, {BLOCK}"
    )
    needed = blocks.mapInPandas(_branches(routes, radii, longest), f"route int, {BLOCK}")
    found = needed.join(pages.drop("radius"), "route").mapInPandas(search, result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_match_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all vectors."""
    vectors = whole_vectors(read_table(spark, base_dir, "embeddings").select("vec_id", "embedding"))
    return top_matches(vectors, F.col("vec_id") % 20 == 0)
