"""Collocations against a plain count of every phrase, on made-up texts."""

import random
import re
from collections import Counter

import numpy as np

from viewcube.llm import collocations


def brute_force(rows, least, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    frequent = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    hidden = {(p[0], *p[i:j]) for p, a in frequent.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and counts[(p[0], *p[i:j])] <= a}
    result = []
    for p, a in frequent.items():
        if p not in hidden:
            cuts = [(1000 * a * totals[p[0]] // (counts[p[:k]] * counts[(p[0], *p[k:])]), k, counts[p[:k]], counts[(p[0], *p[k:])]) for k in range(2, len(p))]
            score, _, left, right = min(cuts)
            result.append((p[0], -score, -a, " ".join(p[1:]).encode(), left, right, totals[p[0]]))
    ranked, seen = [], Counter()
    for lang, score, a, phrase, left, right, n in sorted(result):
        seen[lang] += 1
        if seen[lang] <= top:
            ranked.append((lang, seen[lang], phrase.decode(), -a, left, right, n, -score))
    return ranked


def test_collocations_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "CHUNK", 300)
    draw = random.Random(5)
    words = ["New", "york", "city", "été", "Über", "a", "b", "c d", "the", "of"]
    rows = [(draw.choice(["en", "fr", None]), " ".join(draw.choices(words, weights=range(10, 0, -1), k=draw.randint(0, 60)))) for _ in range(80)]
    rows = [(lang, text.replace(" a ", draw.choice([" a, ", "\n", "\t a  ", " a "]))) for lang, text in rows]
    rows += [("en", None), ("fr", ""), ("de", "..."), ("en", "new york city hall " * 40)] + [("en", "the same row, the same row")] * 9
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as words", "2 as key")
    got = [tuple(r) for r in collocations.mine_collocations(docs, 8, 15).orderBy("lang", "rank").collect()]
    assert got == brute_force(rows, 8, 15) and len(got) == 45


def test_texts_without_frequent_pairs(spark):
    docs = spark.createDataFrame([("en", "all of these words differ"), ("de", "one"), ("fr", "x" * 100_000)], "lang string, text string")
    assert collocations.mine_collocations(docs, 2).collect() == []


def test_no_texts_give_no_phrases(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_prefix_counts_follow_weights():
    words = np.array([[5, 6, 0], [5, 6, 7], [5, 8, 0], [9, 0, 0]], np.uint64)
    row, length, total = collocations.frequent_prefixes(words, np.array([2, 3, 1, 4]), 4)
    found = sorted((*words[r, :n].tolist(), t) for r, n, t in zip(row, length, total, strict=True))
    assert found == [(5, 6), (5, 6, 5), (9, 4)]
