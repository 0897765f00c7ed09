"""Mine phrases whose words occur together more often than apart.

Texts become suffixes: from every word, the words that follow it within its
piece. Suffixes are sent to tasks by their leading words, and each task sorts
pointers to them with a multikey three-way quicksort. A part whose suffixes are
equal so far is a phrase, and its size is the count. Parts that are too small
are left at once, so most suffixes are never sorted to the end.

Words and neighbouring pairs are counted first. A suffix ends where a pair is
too rare for any phrase, which leaves few suffixes to send.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewcube.llm.common import stage
from viewcube.llm.words import STEP, mix, runs
from viewcube.sources.tables import read_table

LONGEST = 5
CHUNK = 1 << 19  # bytes of text hashed at once; bounds the memory of a task
TOGETHER = 1 << 20  # words counted at once before counts leave the task
ROWS = 200_000  # suffixes sorted at once
FILTER_BITS = 1 << 27  # most bits of the filter of frequent pairs: 16 MB

BREAK = re.compile(rb"[.,;:!?\n\x0b\x0c\r]")
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")] = 1
KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2
LETTER = mix(np.arange(1, 257, dtype=np.uint64) * STEP)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


class Tokenizer:
    """Cuts lower-cased bytes into words and hashes all of them at once.

    The hash of a word is a polynomial of its bytes, taken as the difference of
    two running sums, so no word becomes a Python string.
    """

    def __init__(self) -> None:
        self.powers = self.inverses = np.zeros(0, np.uint64)

    def words(self, data: np.ndarray, seed: np.uint64) -> tuple[np.ndarray, ...]:
        """Hash, piece number, start and end of every word of ``data``."""
        if len(data) > len(self.powers):
            self.powers, self.inverses = _powers(BASE, len(data)), _powers(INVERSE, len(data))
        kind = KIND[data]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], kind == 0, [False]]).astype(np.int8)))
        start, end = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(LETTER[data] * self.powers[: len(data)])])
        hashes = mix(((sums[end] - sums[start]) * self.inverses[start]) ^ seed)
        piece = np.cumsum(kind == 2, dtype=np.int32)[start]
        return np.maximum(hashes, np.uint64(1)), piece, start, end


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, np.uint64, bytes]]:
    """Language, its seed and lower-cased text, cut between pieces only."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            seed = pd.util.hash_array(np.array([lang], object), categorize=False)[0]
            turn = texts.str.len().cumsum() // CHUNK
            for _, some in texts.groupby(turn):
                data = "\n".join(some).encode("utf-8", "replace").lower()
                start = 0
                while start < len(data):
                    cut = BREAK.search(data, min(start + CHUNK, len(data)))
                    end = cut.end() if cut else len(data)
                    yield lang, seed, data[start:end]
                    start = end


def _joined(words: np.ndarray, piece: np.ndarray) -> np.ndarray:
    """Whether each word but the last is followed by a word of its piece."""
    return piece[1:] == piece[:-1]


def _word_and_pair_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    tokenizer, kept, size = Tokenizer(), ([], []), 0

    def counted() -> Iterator[pd.DataFrame]:
        for words, arrays in enumerate(kept, 1):
            keys, n = np.unique(np.concatenate(arrays), return_counts=True)
            yield pd.DataFrame({"lang": None, "words": words, "key": keys.view(np.int64), "n": n})

    for lang, seed, data in _chunks(batches):
        hashes, piece, _, _ = tokenizer.words(np.frombuffer(data, np.uint8), seed)
        yield pd.DataFrame({"lang": [lang], "words": 0, "key": 0, "n": len(hashes)})
        kept[0].append(hashes)
        kept[1].append(runs(hashes, 2)[_joined(hashes, piece)])
        size += len(hashes)
        if size >= TOGETHER:
            yield from counted()
            kept, size = ([], []), 0
    if size:
        yield from counted()


def _filter_of(keys: DataFrame) -> np.ndarray:
    """A bit array with the bits of all ``key`` values set, 16 MB at most.

    Other keys may meet a set bit. That costs work, and never a phrase.
    """
    bits = min(FILTER_BITS, 1 << max(16, int(keys.count() * 16).bit_length()))
    place = F.col("key").bitwiseAND(F.lit(bits - 1))
    rows = keys.select(F.shiftright(place, 6).alias("cell"), F.expr(f"shiftleft(1L, cast((key & {bits - 1}) & 63 as int))").alias("bit"))
    cells = rows.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toPandas()
    result = np.zeros(bits // 64, np.uint64)
    result[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64).view(np.uint64)
    return result


def _in_filter(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & np.uint64(len(cells) * 64 - 1)
    return (cells[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _suffixes(frequent: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Pairs with their text, and longer suffixes, each once per chunk with its count."""

    def rows(words: np.ndarray, n: np.ndarray, lang: str | None, text: list[str] | None) -> pd.DataFrame:
        columns = {f"w{i + 1}": words[:, i].view(np.int64) for i in range(LONGEST)}
        return pd.DataFrame({**columns, "n": n, "lang": lang, "text": text})

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = Tokenizer()
        for lang, seed, data in _chunks(batches):
            hashes, piece, start, end = tokenizer.words(np.frombuffer(data, np.uint8), seed)
            if len(hashes) < 2:
                continue
            pairs = runs(hashes, 2)
            linked = _joined(hashes, piece) & _in_filter(frequent, pairs)
            at = np.flatnonzero(linked)
            if not len(at):
                continue
            _, first, n = np.unique(pairs[at], return_index=True, return_counts=True)
            words = np.zeros((len(hashes) + LONGEST, LONGEST), np.uint64)
            words[: len(hashes), 0] = hashes
            going = linked
            for i in range(1, LONGEST):
                words[: len(going), i] = np.where(going, hashes[i:], 0)
                going = going[:-1] & linked[i:]
            first = at[first]
            text = [f"{data[start[i]:end[i]].decode('utf-8', 'replace')} {data[start[i + 1]:end[i + 1]].decode('utf-8', 'replace')}" for i in first]
            pair = words[first]
            pair[:, 2:] = 0
            yield rows(pair, n, lang, text)
            longer = words[at[words[at, 2] > 0]]
            if not len(longer):
                continue
            digest = np.zeros(len(longer), np.uint64)
            for i in range(LONGEST):
                digest = mix((digest + STEP) ^ longer[:, i])
            _, first, n = np.unique(digest, return_index=True, return_counts=True)
            yield rows(longer[first], n, None, None)

    return found


def frequent_prefixes(words: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, length and count of every prefix that is shared by a total weight of ``least``.

    ``words`` has one suffix per row, filled up with zeros. The pointers to them
    are sorted by multikey three-way quicksort, all parts of a pass at once: each
    part is split into words below, equal to and above a pivot, and the equal
    ones go on with the next word.
    """
    found = [np.zeros((3, 0), np.int64)]
    at, sizes, depth = np.arange(len(words)), np.array([len(words)]), np.array([0])
    while len(at):
        part = np.repeat(np.arange(len(sizes)), sizes)
        word = words[at, depth[part]]
        pivot = word[np.cumsum(sizes) - sizes + sizes // 2]
        side = 3 * part + 1 + (word > pivot[part]) - (word < pivot[part])
        count = 3 * len(sizes)
        total = np.bincount(side, weights[at], count).astype(np.int64)
        at = at[np.argsort(side, kind="stable")]
        sizes, depth = np.bincount(side, minlength=count), np.repeat(depth, 3)
        depth[1::3] += 1
        alive = total >= least
        alive[1::3] &= pivot > 0
        equal = np.flatnonzero(alive[1::3]) * 3 + 1
        found.append(np.stack([at[(np.cumsum(sizes) - sizes)[equal]], depth[equal], total[equal]]))
        alive &= depth < words.shape[1]
        at = at[np.repeat(alive, sizes)]
        sizes, depth = sizes[alive], depth[alive]
    return tuple(np.concatenate(found, axis=1))


def _phrases(least: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def sort(group: pd.DataFrame) -> pd.DataFrame:
        words = group[[f"w{i + 1}" for i in range(LONGEST)]].to_numpy(np.int64).view(np.uint64)
        row, length, total = frequent_prefixes(words, group["n"].to_numpy(), least)
        kept = length > 2
        phrases = [words[i, :n].view(np.int64) for i, n in zip(row[kept], length[kept], strict=True)]
        return pd.DataFrame({"words": phrases, "a": total[kept]})

    return sort


def _scored(phrases: DataFrame, parts: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase with the cut that explains it best: the lowest score, then the shortest first part."""
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    heads = parts.select(F.col("words").alias("head"), F.col("a").alias("l"))
    tails = parts.select(F.col("words").alias("tail"), F.col("a").alias("r"))
    both = (
        cuts.withColumn("head", F.expr("slice(words, 1, k)"))
        .withColumn("tail", F.expr("slice(words, k + 1, size(words) - k)"))
        .join(heads, "head").join(tails, "tail").join(totals, "lang")
    )
    wide = "cast({} as decimal(19, 0))"
    score = F.expr(f"({wide.format('a')} * {wide.format('total')} * 1000BD) div ({wide.format('l')} * {wide.format('r')})")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r", F.col("total").alias("n"))).alias("cut")
    return both.groupBy("words", "lang", "phrase", "a").agg(lowest).select("words", "lang", "phrase", "a", "cut.*")


def _whole(phrases: DataFrame) -> DataFrame:
    """``phrases`` without those that only ever occur inside a longer one."""
    places = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1), i -> slice(words, i, n))))"
    )
    inner = phrases.where(F.size("words") > 2).select(F.explode(places).alias("words"), F.col("a").alias("outer"))
    most = inner.groupBy("words").agg(F.max("outer").alias("outer"))
    return phrases.join(most, "words", "left").where("outer is null or outer < a").drop("outer")


def mine_collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to five words of each language.

    ``docs`` has ``text`` and ``lang``; a null text is empty, a null language
    ``und``, and other columns are ignored. Phrases do not cross punctuation or
    line ends, and A-Z are lower-cased. Returns ``lang``, ``rank``, ``phrase``,
    its count ``a``, the counts ``l`` and ``r`` of the two parts that explain it
    best, the words of the language ``n``, and ``score``, 1000 times how much
    more often the parts meet than by chance. No phrase rarer than ``least`` is
    returned, nor one that never occurs outside a longer phrase.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = texts.mapInPandas(_word_and_pair_counts, "lang string, words int, key long, n long")
    # The counts are partial sums already, so they are dealt out as they are.
    counts = stage(counts.repartition("words", "key").groupBy("lang", "words", "key").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("words") == 0)), "phrase_counts")
    totals = counts.where("words = 0").select("lang", F.col("n").alias("total"))
    pairs = counts.where("words = 2")
    columns = ", ".join(f"w{i + 1} long" for i in range(LONGEST))
    suffixes = stage(texts.mapInPandas(_suffixes(_filter_of(pairs)), f"{columns}, n long, lang string, text string"), "suffixes")

    pair_text = stage(
        suffixes.where("text is not null").groupBy("w1", "w2", "lang").agg(F.sum("n").alias("a"), F.min("text").alias("text")).where(F.col("a") >= least),
        "frequent_pairs",
    )
    longer = suffixes.where("w3 <> 0").drop("lang", "text")
    groups = max(1, -(-longer.count() // ROWS))
    routed = longer.withColumn("route", F.pmod(F.xxhash64("w1", "w2", "w3"), F.lit(groups)))
    phrases = routed.groupBy("route").applyInPandas(_phrases(least), "words array<long>, a long")
    phrases = stage(phrases.unionByName(pair_text.select(F.array("w1", "w2").alias("words"), "a")), "phrases")

    halves = F.expr("array(struct(w1 as key, split_part(text, ' ', 1) as word), struct(w2 as key, split_part(text, ' ', 2) as word))")
    words = pair_text.select("lang", F.inline(halves)).groupBy("key").agg(F.min("lang").alias("lang"), F.min("word").alias("word"))
    spelled = (
        phrases.select("words", "a", F.posexplode("words").alias("place", "key")).join(words, "key")
        .groupBy("words", "a").agg(F.min("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("place", "word"))).alias("spelled"))
        .select("words", "a", "lang", F.array_join(F.col("spelled")["word"], " ").alias("phrase"))
    )
    parts = phrases.unionByName(counts.where("words = 1").select(F.array("key").alias("words"), F.col("n").alias("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = _scored(_whole(spelled), parts, totals).withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most telling phrases of every language of the documents."""
    return mine_collocations(read_table(spark, base_dir, "documents").select("lang", "text"))
