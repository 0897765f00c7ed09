"""The trie of shared conversation openings, with totals for every node.

Conversations that open with the same turns share the work of encoding them. A
node is a distinct sequence of first turns, known by the digest of its chain.

Subtree totals need no traversal across tasks. Each node belongs to the smallest
conversation that passes through it, and every shard takes whole conversations:
their own nodes with values, the nodes above them without. A shard keeps its
nodes in flat arrays, addressed by a minimal perfect hash, and adds values from
the deepest level up. The sums of all shards are then added per node. So neither
a first turn that all conversations share nor one long conversation grows a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewcube.llm.common import stage
from viewcube.llm.words import STEP, mix
from viewcube.sources.tables import read_table

SHARD_ROWS = 500_000
ROOT = hashlib.md5(b"").digest()


class SlotTable:
    """A minimal perfect hash of distinct 16-byte digests.

    Every level hashes the digests that are left into as many cells. Those alone
    in their cell keep it, the others go on to the next level. A slot is the
    number of kept cells before it. The digest is stored at its slot, so a digest
    that is not in the table is recognised.
    """

    def __init__(self, digests: np.ndarray) -> None:
        self.levels, before = [], 0
        left = digests.view(np.uint64).reshape(-1, 2)
        self.keys = np.zeros_like(left)
        while len(left):
            cell = self._cells(left, len(self.levels), len(left))
            alone = np.bincount(cell, minlength=len(left)) == 1
            slots = np.where(alone, before + np.cumsum(alone) - 1, -1)
            kept = alone[cell]
            self.keys[slots[cell[kept]]] = left[kept]
            self.levels.append(slots)
            before, left = before + int(alone.sum()), left[~kept]

    @staticmethod
    def _cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((level + 1) * int(STEP) % 2**64)
        return (mix(mix(keys[:, 0] ^ seed) + keys[:, 1]) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 where the table does not hold it."""
        keys = digests.view(np.uint64).reshape(-1, 2)
        result, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, slots in enumerate(self.levels):
            found = slots[self._cells(keys[left], level, len(slots))]
            result[left] = found
            left = left[found < 0]
        known = result >= 0
        known[known] = (self.keys[result[known]] == keys[known]).all(axis=1)
        return np.where(known, result, -1)


def _packed(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.dtype("V16"))


def _chains(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The node of every turn: a digest of the turn and the node before it."""
    last, node = None, ROOT
    for batch in batches:
        nodes, parents = [], []
        for conv, depth, turn in zip(batch["conv_id"], batch["depth"], batch["digest"], strict=True):
            if conv != last:
                last, node = conv, ROOT
            parents.append(node if depth else None)
            node = hashlib.md5(node + turn).digest() if depth else ROOT
            nodes.append(node)
        yield batch[["conv_id", "depth", "bytes", "ends"]].assign(node=nodes, parent=parents)


def _end_hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the ids that end at each node. Ids arrive in order and are
    hashed as they come, so their number is not bounded by memory."""
    node, state = None, hashlib.sha256()
    for batch in batches:
        done = []
        for at, ids in batch.groupby("node", sort=False)["conv_id"]:
            text = ",".join(map(str, ids)).encode()
            if at == node:
                state.update(b"," + text)
                continue
            if node is not None:
                done.append((node, state.hexdigest()))
            node, state = at, hashlib.sha256(text)
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "ends_sha256"])


def _subtree_sums(shard: pd.DataFrame) -> pd.DataFrame:
    """Each node's sums over those nodes below it that this shard's conversations own."""
    nodes, depth = _packed(shard["node"]), shard["depth"].to_numpy()
    table = SlotTable(np.unique(nodes.view(np.uint64).reshape(-1, 2), axis=0))
    slot, size = table.slots(nodes), len(table.keys)
    parent = np.full(size, -1)
    below = depth > 0
    parent[slot[below]] = table.slots(_packed(shard["parent"][below]))
    own = shard["own"].to_numpy()
    sums = np.zeros((size, 3), np.int64)
    children, leaves, saved = sums.T
    np.add.at(children, parent[slot[own & below]], 1)
    leaves[slot[own]] = shard["leaf"].to_numpy()[own]
    saved[slot[own]] = shard["saved"].to_numpy()[own]
    level = np.zeros(size, np.int64)
    level[slot] = depth
    order = np.argsort(level, kind="stable")
    for slots in reversed(np.split(order, np.flatnonzero(np.diff(level[order])) + 1)):
        if level[slots[0]]:
            np.add.at(leaves, parent[slots], leaves[slots])
            np.add.at(saved, parent[slots], saved[slots])
    keys = [k.tobytes() for k in table.keys]
    return pd.DataFrame({"node": keys, "n_children": children, "n_leaves": leaves, "saved_tokens": saved})


def conversation_trie(turns: DataFrame) -> DataFrame:
    """One row per node of the trie of ``turns`` (``conv_id``, ``depth``, ``role``, ``text``).

    Every conversation has a row of depth 0, which stands for its empty start,
    and one row per turn, numbered from 1. Null roles and texts are empty. The
    result has ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (bytes of the
    subtree that need no second encoding) and ``ends_sha256`` of the ids of the
    conversations that end there.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    last = F.lead("depth").over(Window.partitionBy("conv_id").orderBy("depth")).isNull()
    rows = turns.select("conv_id", "depth", digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    ordered = rows.withColumn("ends", last).repartition("conv_id").sortWithinPartitions("conv_id", "depth")
    chains = stage(ordered.mapInPandas(_chains, "conv_id long, depth int, bytes long, ends boolean, node binary, parent binary"), "chains")

    members = F.count("*").alias("n_convs")
    nodes = chains.groupBy("node").agg(
        F.min("conv_id").alias("owner"), members, F.count_if("ends").alias("n_ends"),
        F.max("depth").alias("level"), F.max("parent").alias("above"), F.max("bytes").alias("size"),
    )
    nodes = stage(nodes, "trie_nodes")
    # A conversation owns the lower end of its chain, so one that does not own
    # its last node is a copy and brings nothing.
    copies = chains.where("ends").join(nodes.select("node", "owner"), "node").where("conv_id <> owner").select("conv_id")
    owned = nodes.select("node", "owner", ((F.col("n_convs") - 1) * F.col("size")).alias("saved"), (F.col("n_convs") == F.col("n_ends")).alias("leaf"))
    valued = (
        chains.join(copies, "conv_id", "left_anti").join(owned, "node")
        .select("conv_id", "node", "parent", "depth", (F.col("owner") == F.col("conv_id")).alias("own"), "saved", "leaf")
    )
    shards = max(1, -(-chains.count() // SHARD_ROWS))
    sums = (
        valued.groupBy(F.pmod(F.xxhash64("conv_id"), F.lit(shards)))
        .applyInPandas(_subtree_sums, "node binary, n_children long, n_leaves long, saved_tokens long")
        .groupBy("node").agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    )
    ends = chains.where("ends").select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    hashes = ends.mapInPandas(_end_hashes, "node binary, ends_sha256 string")
    parents = nodes.select(F.col("node").alias("above"), F.col("owner").alias("parent_conv_id"))
    nobody = F.lit(hashlib.sha256(b"").hexdigest())
    return (
        nodes.join(parents, "above", "left").join(sums, "node").join(hashes, "node", "left")
        .select(
            F.col("owner").alias("conv_id"), F.col("level").cast("long").alias("depth"), "parent_conv_id", "n_convs",
            "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nobody).alias("ends_sha256"),
        )
    )


def _place(*order: str | Column) -> Column:
    return F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))


def with_shared_openings(conversations: DataFrame, family: int = 5, longest: int = 8) -> DataFrame:
    """Conversations that continue one another, as branches of a chat do.

    Of every ``family`` neighbouring ids, all open with turns of the first: its
    first ``h`` turns (0 to ``longest``, fixed by the id) take the place of their
    own. Turns are ordered by ``turn``, null first, then role and text. Returns
    the turns numbered from 1, and a row of depth 0 for every conversation.
    """
    columns = ["conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]]
    own = conversations.select(*columns).select("conv_id", "role", "text", _place(F.asc_nulls_first("turn"), "role", "text").alias("place"))
    first = F.col("conv_id") - F.col("conv_id") % family
    ids = conversations.select("conv_id").distinct().select(
        "conv_id", first.alias("first"), (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (longest + 1)).alias("h")
    )
    opening = own.where(F.col("place") <= longest).withColumnRenamed("conv_id", "first")
    borrowed = ids.join(opening, "first").where("place <= h").select("conv_id", "place", "role", "text")
    rest = own.join(ids, "conv_id").where("place > h").select("conv_id", "place", "role", "text")
    turns = borrowed.unionByName(rest).withColumn("depth", _place("place")).drop("place")
    empty = F.lit(None).cast("string")
    return turns.unionByName(ids.select("conv_id", F.lit(0).alias("depth"), empty.alias("role"), empty.alias("text")))


def conversation_trie_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every node of the trie of all conversations."""
    return conversation_trie(with_shared_openings(read_table(spark, base_dir, "conversations")))
