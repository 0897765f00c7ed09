"""Operators that compare or weigh whole texts, on rows built by the tests."""

import random
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from viewcube.llm import decontaminate, near_dedup, source_mix, toxicity, vector_search
from viewcube.llm.common import sent_if_few
from viewcube.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, copy string"
rng = random.Random(7)
WORDS = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "ra", "lo", "mi", "st")]


def prose(n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_near_duplicates_share_a_class(spark):
    base = prose(200)
    edited = [" ".join(["edit", *base.split()[1:-i]]) for i in range(1, 8)]
    texts = [*edited, base, base, base.upper(), prose(200), None, "", "one two", "one two"]
    docs = spark.createDataFrame([(i, t, "s", "c") for i, t in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert [found[i] for i in range(15)] == [0] * 10 + [10, 11, 11, 13, 13]
    assert {r["doc_id"] for r in near_dedup.drop_near_duplicates(docs).collect()} == {0, 10, 11, 13}


def test_one_row_of_each_class_stays(spark):
    one, two, three, four = (prose(100) for _ in range(4))
    rows = [(None, one), (None, one), (None, f"{one} more"), (1, two), (1, two), (2, three), (2, f"{three} more"), (None, three), (3, four)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_dedup.drop_near_duplicates(docs).collect()
    assert sorted((r["doc_id"] or 0, r["text"].split()[0]) for r in kept) == [
        (i, t.split()[0]) for i, t in enumerate((one, two, three, four))
    ]


def test_texts_stay_in_place_where_few_are_copies(spark, capsys):
    one, two = prose(100), prose(100)
    docs = spark.createDataFrame([(1, one), (2, two), (2, two), (3, one), (8, None)], "doc_id long, text string")
    bound = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the keys were too many for Spark's own bound
    try:
        kept = near_dedup.drop_near_duplicates(docs)
        kept.explain()
        plan = capsys.readouterr().out
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 8]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", bound)


def test_long_lists_of_keys_are_joined_by_a_shuffle(spark, capsys):
    keys, docs = spark.range(5), spark.range(3, 9)
    bound = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for limit, join in ((5, "BroadcastHashJoin"), (4, "SortMergeJoin")):
            kept = docs.join(sent_if_few(keys, limit), "id", "left_anti")
            kept.explain()
            assert join in capsys.readouterr().out
            assert sorted(r["id"] for r in kept.collect()) == [5, 6, 7, 8]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", bound)


def test_loose_copies_are_classed_by_every_similar_pair(spark):
    # Made-up texts: copies of one text with ever more words replaced, so that
    # many share a band with the others but only some are similar enough.
    generator = np.random.default_rng(7)
    base = [f"w{i}" for i in range(200)]
    texts = []
    for n in range(60):
        words = list(base)
        for i in generator.choice(200, n // 6, replace=False):
            words[i] = f"x{generator.integers(50)}"
        texts.append(words)
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    root = list(range(60))
    for a in range(60):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert got == dict(enumerate(root))
    assert 1 < len(set(root)) < 60


def test_signatures_estimate_weighted_similarity():
    one, two = np.arange(1, 401, dtype=np.uint64), np.arange(101, 501, dtype=np.uint64)
    a, b = near_dedup.signatures([one, two], [np.full(400, 2.0), np.full(400, 1.0)], size=2000)
    assert abs((a == b).mean() - 300 / (2 * 400 + 100)) < 0.04


def test_components_of_a_chain(spark):
    chain = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    roots = connected_components(chain.union(spark.createDataFrame([(90, 91)], "a long, b long")))
    assert {r["node"]: r["root"] for r in roots.collect()} == {**dict.fromkeys(range(1, 41), 1), 90: 90, 91: 90}


def test_reordered_benchmark_passages_are_found(spark):
    item = [prose(12), prose(12), prose(12)]
    leaked = f"{prose(50)} {item[2]}. {prose(5)}\n{item[0]}, {prose(3)} {item[1].upper()}"
    docs = spark.createDataFrame([(1, leaked, "s", "c"), (2, prose(300), "s", "c"), (3, None, "s", "c"), (4, item[0], "s", "c")], SCHEMA)
    benchmark = spark.createDataFrame([(5, " ".join(item)), (5, " ".join(item)), (6, "too short"), (7, None)], "item_id long, text string")
    found = decontaminate.find_leaks(docs, benchmark).collect()
    assert [(r["doc_id"], r["item_id"], r["coverage"], r["tiles"]) for r in found] == [(1, 5, 1.0, 3)]
    assert {r["doc_id"] for r in decontaminate.drop_leaks(docs, benchmark).collect()} == {2, 3, 4}


def _plain_tiles(text, item):
    """Greedy string tiling that tries every pair of positions."""
    used, tiles = [set(), set()], []
    while True:
        best = []
        for j in range(len(item)):
            for i in range(len(text)):
                n = 0
                while i + n < len(text) and j + n < len(item) and text[i + n] == item[j + n] and i + n not in used[0] and j + n not in used[1]:
                    n += 1
                best.append((-n, j, i))
        n, j, i = min(best, default=(0, 0, 0))
        if -n < decontaminate.SHORTEST:
            return tiles
        used[0].update(range(i, i - n))
        used[1].update(range(j, j - n))
        tiles.append(-n)


def test_tiling_and_leaks_equal_brute_force(spark):
    # Few different words, so that texts and items repeat themselves a lot.
    made = random.Random(5)
    texts = [made.choices("abc" if i % 2 else "abcdefgh", k=made.randint(0, 40)) for i in range(40)]
    items = [made.choices("abc" if i % 2 else "abcdefgh", k=made.randint(3, 25)) for i in range(12)]
    texts += [items[0] + items[1], ["a", "b"] * 6]
    items += [["a", "b"] * 6, ["a"] * 12]
    wanted = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            tiles = _plain_tiles(text, item)
            codes = [np.array([ord(w) for w in words], np.uint64) for words in (text, item)]
            assert decontaminate.greedy_tiles(*codes) == tiles
            if len(item) >= 5 and sum(tiles) >= 0.6 * len(item):
                wanted[d, i] = (pytest.approx(sum(tiles) / len(item)), len(tiles))
    docs = spark.createDataFrame([(d, " ".join(t)) for d, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): (r["coverage"], r["tiles"]) for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert found == wanted and (len(texts) - 1, len(items) - 2) in found


def test_repeated_wording_is_tiled_in_little_memory():
    same = np.ones(50_000, np.uint64)
    assert decontaminate.greedy_tiles(same, same[:20_000]) == [20_000]
    blocks = np.concatenate([np.append(same[:6], i) for i in range(2, 3000)]).astype(np.uint64)
    other = np.concatenate([np.append(same[:6], i) for i in range(5000, 8000)]).astype(np.uint64)
    assert decontaminate.greedy_tiles(blocks, other) == [6] * 2998


def test_toxic_texts_score_higher(spark):
    # Made-up insults: forms of one stem that clean texts never use.
    texts = [(i, prose(40) + (f" zgrub{rng.choice(WORDS)} zgrub{rng.choice(WORDS)}" if i % 4 == 0 else "")) for i in range(600)]
    docs = spark.createDataFrame([*texts, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(None, 1)], "doc_id long, toxic int")
    docs = docs.selectExpr("*", "0 as toxic", "1 as fold")  # names that the operator uses itself
    rows = toxicity.score_toxicity(docs, labels).collect()
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 600]
    assert len(held) > 60 and sum(r["predicted"] == int(r["doc_id"] % 4 == 0) for r in held) >= 0.95 * len(held)
    assert all(r["score"] < 0.5 for r in rows if r["doc_id"] >= 900) and len(rows) == 602


def test_memory_of_a_task_does_not_grow_with_its_batch():
    # Made-up words, each of them once.
    texts = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(4000)]
    words = pa.RecordBatch.from_arrays([pa.array(map(str, range(4000))), pa.array([t.split() for t in texts])], ["unit", "words"])
    table = SimpleNamespace(value=(np.zeros(0, np.uint64), np.zeros(0, np.float32)))
    frame = pd.DataFrame({"unit": range(4000), "text": texts})
    leaks = decontaminate._shared_runs(np.zeros(decontaminate.FILTER_WORDS, np.uint64))
    for task, most in ((toxicity._rate_texts(table)(iter([words])), 50_000_000), (leaks(iter([frame])), 15_000_000)):
        tracemalloc.start()
        try:
            rows = sum(len(part) if isinstance(part, pd.DataFrame) else part.num_rows for part in task)
            assert tracemalloc.get_traced_memory()[1] < most
        finally:
            tracemalloc.stop()
        assert rows in (0, 4000)


def test_texts_stay_in_place_where_few_are_toxic(spark, capsys):
    # Labels and texts are made up for the test.
    docs = spark.createDataFrame([(i, "vile scum" if i % 2 else "a calm day") for i in range(40)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) as toxic")
    bound = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the keys were too many for Spark's own bound
    try:
        kept = toxicity.drop_toxic(docs, labels)
        kept.explain()
        plan = capsys.readouterr().out
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert {r["doc_id"] for r in kept.collect()} == set(range(0, 40, 2))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", bound)


def test_text_ratios_come_from_whole_words(spark):
    # Made-up words and ratios: "abab" has letters of many contexts, "c" of one.
    pad, end = toxicity.PAD, toxicity.END
    runs = {w: [(pad * 5 + w + end)[i : i + 6] for i in range(len(w) + 1)] for w in ("abab", "c", "dé")}
    ratio = {run: (-1.0) ** i * (i + 1) for i, run in enumerate(runs["abab"] + runs["c"])} | {pad * 5: 0.25}
    whole = {w: sum(ratio.get(r, ratio.get(r[:5], 0.0)) for r in rs) for w, rs in runs.items()}
    texts = {"a": "Abab c, c abab. DÉ", "b": "c", "d": None, "e": "dé dé abab"}
    docs = spark.createDataFrame([*texts.items(), ("a", texts["a"])], "unit string, text string")
    model = spark.createDataFrame(list(ratio.items()), "key string, ratio double")
    for common, model_rows in ((1, 0), (2, 0), (toxicity.COMMON, 0), (toxicity.COMMON, toxicity.MODEL_ROWS)):
        rows = toxicity.text_ratios(docs, model, common, model_rows).collect()
        assert sorted(r["unit"] for r in rows) == ["a", "a", "b", "d", "e"]
        for r in rows:
            words = [whole[w.strip(",.")] for w in (texts[r["unit"]] or "").lower().split()]
            assert r["mean_ratio"] == pytest.approx(sum(words) / max(1, len(words)))
            assert r["peak_ratio"] == pytest.approx(max([0.0, *words])) and r["log_words"] == pytest.approx(np.log1p(len(words)))


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, prose(rng.randint(1, 60)), rng.choice(["a", "b", "b", "b", None]), "c") for i in range(900)]
    docs = spark.createDataFrame([*rows, (None, None, "a", "c"), (950, "", "b", "c")], SCHEMA)
    first = source_mix.plan_mix(docs, block_rows=100).collect()
    size = {r["source"]: r["source_size"] for r in first}
    target = {r["source"]: r["target"] for r in first}
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    for source in size:
        taken = sum(r["size"] * r["copies"] for r in first if r["source"] == source)
        assert target[source] <= 2 * size[source] + 1e-6 and abs(taken - target[source]) <= 60
    assert max(r["copies"] for r in first) <= 2
    again = source_mix.plan_mix(docs, block_rows=100).collect()
    assert {(r["unit"], r["copies"]) for r in first} == {(r["unit"], r["copies"]) for r in again}


def test_mix_plans_every_repeated_row(spark):
    rows = [(i % 40, f"{'word ' * (i % 40)}end", "ab"[i % 3 == 0], "c") for i in range(120)] + [(None, None, None, "c")] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = source_mix.plan_mix(docs).collect()
    assert sorted((r["doc_id"] or 0, r["source"] or "") for r in plan) == sorted((r[0] or 0, r[2] or "") for r in rows)
    assert source_mix.mix_documents(docs).count() == sum(r["copies"] for r in plan)
    for source in "ab":
        own = [r for r in plan if r["source"] == source]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= 80


def test_vector_search_equals_brute_force(spark):
    made = np.random.default_rng(3).normal(size=(600, 12))
    made[100:300] = made[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(made)]
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 12), (1003, [])]
    vectors = vector_search.whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    whole = np.floor(64 * made).astype(int)
    found = {}
    for r in vector_search.top_matches(vectors, F.col("vec_id") % 50 == 0, k=7).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for q in range(0, 600, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(600) if i != q)[:7]
        assert found[q] == [(i, -s) for s, i in best]


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels, items = spark.createDataFrame([], "doc_id long, toxic int"), spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (
        near_dedup.drop_near_duplicates(docs), toxicity.drop_toxic(docs, labels), decontaminate.drop_leaks(docs, items),
        source_mix.mix_documents(docs), vector_search.top_matches(vector_search.whole_vectors(vectors), F.lit(True)),
    ):
        assert result.count() == 0

def test_bitmaps_refuse_no_similar_pair():
    """Blocks against exact comparison, over sizes that need folded bitmaps."""
    rng = np.random.default_rng(3)
    sets = []
    for size in [1, 2, 7, 8, 9, 60, 64, 70, 500, 513, 600]:
        base = rng.integers(0, 2**63, size, dtype=np.uint64)
        for share in [1.0, 0.95, 0.9, 0.85, 0.8, 0.6, 0.3]:
            kept = base[: max(1, round(share * size))]
            sets.append(np.unique(np.append(kept, rng.integers(0, 2**63, rng.integers(0, 1 + size // 12), dtype=np.uint64))))
    texts = pd.DataFrame({"node": range(len(sets)), "root": [i // 2 for i in range(len(sets))], "total": [len(s) for s in sets]})
    texts["bits"] = [near_dedup.bitmap(s) for s in sets]
    texts["part"] = texts["node"] % 3

    def similar(i, j):
        common = len(np.intersect1d(sets[i], sets[j]))
        return common >= 0.8 * (len(sets[i]) + len(sets[j]) - common)

    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if i // 2 != j // 2]
    exact = {p for p in pairs if similar(*p)}
    found = []
    for low in range(3):
        for high in range(low, 3):
            block = near_dedup._matches_in_block(texts[texts["part"].isin([low, high])], 0.8)
            found += [(max(p), min(p)) for p in zip(block["node"], block["center"], strict=True)]
    assert len(found) == len(set(found)) and exact and exact <= set(found) <= set(pairs)
    assert len(found) < 1.5 * len(exact)  # and most others are refused
