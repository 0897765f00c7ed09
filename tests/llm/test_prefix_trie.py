"""The conversation trie against a plain dictionary of prefixes, on made-up chats."""

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np

from viewcube.llm import prefix_trie


def brute_force(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(ts)] for c, ts in own.items()}
    rebuilt = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 9
        rebuilt[c] = own.get(c - c % 5, [])[:h] + turns[h:]
    members = defaultdict(list)
    for c in sorted(rebuilt):
        for d in range(len(rebuilt[c]) + 1):
            members[tuple(rebuilt[c][:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def totals(node):
        below = [totals(c) for c in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        return sum(b[0] for b in below) if below else 1, saved + sum(b[1] for b in below)

    return sorted(
        (m[0], len(node), members[node[:-1]][0] if node else -1, len(m), len(children[node]), *totals(node),
         hashlib.sha256(",".join(str(c) for c in m if len(rebuilt[c]) == len(node)).encode()).hexdigest())
        for node, m in members.items()
    )


def test_trie_equals_a_dictionary_of_prefixes(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SHARD_ROWS", 60)
    draw = random.Random(3)
    rows = [(c, t, draw.choice(["user", "bot", None]), draw.choice(["hi", "hi", "größe", "", None])) for c in range(3, 90) for t in range(draw.randint(1, 5))]
    rows += [(c, t, "user", f"made-up turn {t}") for c in (200, 400, 401) for t in range(12)]
    rows += [(7, None, "user", "untimed"), (9, 0, "user", "again"), (9, 0, "user", "again"), (10**12, 1, "user", "late")]
    chats = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "'x' as node", "1 as depth")
    got = prefix_trie.conversation_trie(prefix_trie.with_shared_openings(chats)).na.fill(-1, ["parent_conv_id"])
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows)


def test_no_conversations_give_no_nodes(spark):
    chats = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.conversation_trie(prefix_trie.with_shared_openings(chats)).collect() == []


def test_slots_are_dense_and_verified():
    keys = np.random.default_rng(1).integers(0, 2**63, (3000, 2)).astype(np.uint64)
    table = prefix_trie.SlotTable(keys[:2000])
    assert sorted(table.slots(keys[:2000])) == list(range(2000))
    assert (table.slots(keys[2000:]) == -1).all()
