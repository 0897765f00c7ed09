"""Find secrets in text by pattern and by novelty.

Passwords, access keys and long hexadecimal strings are found by pattern. A
secret without such a shape still stands out: a word such as "secret" or "key"
stands before or after it, and it does not compress. Its novelty is the number
of bytes it adds to the compressed text around it, with zstandard primed by the
identifiers and words that the corpus uses most. Names, paths and repeated words
cost few bytes there; random strings cost about as much as they hold, whether
they are made of digits, letters or both.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcube.llm.spans import count_kind, written
from viewcube.sources.tables import read_table

KINDS = ("assign", "access", "hex", "novel")
KEYWORDS = r"password|passwd|secret|token|api_?key"
ASSIGN = re.compile(rf"(?i:{KEYWORDS})[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# Whole runs of 32 or more are what remains of all runs after the length test.
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
SENSITIVE = re.compile(rf"(?i:{KEYWORDS}|credential|private|bearer|auth|signature|\bkey)", re.ASCII)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
# An identifier is a name that something is assigned to.
IDENTIFIER = r"[A-Za-z_](?<![A-Za-z0-9_][A-Za-z_])([A-Za-z0-9_]*+)(?=[\"']?\x20{0,4}[:=])"
# Words shorter than a candidate: a secret with copies must not explain itself.
NAME = r"(?<![A-Za-z0-9])[A-Za-z][A-Za-z0-9]{3,14}+(?![A-Za-z0-9])"
DICTIONARY_BYTES = 16_384
REACH = 200  # characters between a sensitive word and a secret, on either side


def identifier_dictionary(docs: DataFrame, size: int = DICTIONARY_BYTES) -> bytes:
    """The names that save most bytes over all texts, best last.

    Names are identifiers and, in texts with a sensitive word, all words. Counts cover every document; only the chosen names, at most ``size``
    bytes of them, reach the caller. That is the fixed size of a zstandard
    dictionary, not a limit on what is counted.
    """
    sensitive = F.rlike("text", F.lit(SENSITIVE.pattern))
    found = [F.regexp_extract_all("text", F.lit(pattern), F.lit(0)) for pattern in (NAME, IDENTIFIER)]
    names = (
        docs.select(F.explode(F.when(sensitive, F.concat(*found)).otherwise(found[1])).alias("name"))
        .where(F.length("name").between(4, 64))
        .groupBy("name")
        .agg(F.count("*").alias("uses"))
        .where("uses > 1")
    )
    best = names.orderBy(F.desc(F.col("uses") * F.length("name")), "name").limit(size // 4)
    chosen, used = [], 0
    for row in best.collect():
        used += len(row["name"]) + 1
        if used > size:
            break
        chosen.append(row["name"])
    return " ".join(reversed(chosen)).encode()


def novelty(value: str, around: str, dictionary: bytes) -> float:
    """Compressed bytes that ``value`` adds to its surroundings, per byte.

    Case is ignored, so that the parts of joinedNames match plain words.
    """
    context = around.lower().encode("utf-8", "replace")
    prime = dictionary.lower() + b" " + context
    settings = zstandard.ZstdCompressionParameters.from_level(
        19, source_size=len(prime) + len(context) + len(value), strategy=zstandard.STRATEGY_BTULTRA, min_match=3, write_content_size=False
    )
    packer = zstandard.ZstdCompressor(
        compression_params=settings, dict_data=zstandard.ZstdCompressionDict(prime, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    )
    return (len(packer.compress(context + value.lower().encode())) - len(packer.compress(context))) / len(value)


def secret_spans(text: str, dictionary: bytes, min_novelty: float) -> list[tuple[int, int, str]]:
    """``(start, rank of the kind, end)`` of every secret, in order."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    cues = [(m.start(), m.end()) for m in SENSITIVE.finditer(text)]
    if not cues:
        return sorted(spans)
    starts, ends = [s for s, _ in cues], [e for _, e in cues]
    base, passed = sorted((s, e) for s, _, e in spans), 0
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        # The first cue that ends within reach before the string must start within reach after it.
        near = bisect_left(ends, start - REACH)
        if near == len(cues) or starts[near] > end + REACH:
            continue
        while passed < len(base) and base[passed][1] <= start:
            passed += 1
        if passed < len(base) and base[passed][0] < end:
            continue
        around = text[max(0, start - REACH) : start] + text[end : end + REACH]
        if novelty(m.group(), around, dictionary) >= min_novelty:
            spans.append((start, 3, end))
    return sorted(spans)


def find_secrets(docs: DataFrame, min_novelty: float = 0.85, dictionary: bytes | None = None) -> DataFrame:
    """``doc_id`` and ``secrets`` (start, end, kind, in order) per document.

    A null text holds none. Rows stay one to one, repeated ones included.
    """
    words = identifier_dictionary(docs) if dictionary is None else dictionary

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [secret_spans(text or "", words, min_novelty) for text in batch["text"]]
            secrets = [[{"start": s, "end": e, "kind": KINDS[k]} for s, k, e in spans] for spans in found]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "secrets": secrets})

    schema = "doc_id string, secrets array<struct<start:int,end:int,kind:string>>"
    plain = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    return plain.mapInPandas(scan, schema).withColumn("doc_id", F.col("doc_id").cast("long"))


def secret_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: counts of secrets by pattern and where each span lies."""
    spans = F.col("secrets")
    return find_secrets(read_table(spark, base_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        *[count_kind(spans, kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(written(F.filter(spans, lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
        written(spans).alias("spans"),
        count_kind(spans, "novel").alias("n_novel"),
    )
