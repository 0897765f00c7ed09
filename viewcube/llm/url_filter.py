"""Allow or block pages by URL: host rules first, then a list of URLs.

A list of blocked URLs may be far larger than memory, while few pages are on
it. A blocked Bloom filter of the list answers "surely not listed" for most
pages without a shuffle. Only the possible hits go on to an exact hash join,
which removes the false positives. The filter has a fixed largest size, so it
is always safe to broadcast; a longer list only passes more pages on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewcube.llm.common import lower_ascii, stage

WORDS = 4
MAX_BLOCKS = 1 << 16
KEYS_PER_BLOCK = 24


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host, its subdomains and every path below ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, lower-cased; else empty."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """After the host, up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """Host and path under which equal pages are listed: no scheme, port,
    ``www.``, query, fragment or closing slash."""
    host = F.regexp_replace(F.regexp_replace(host_of(url), r":[0-9]*$", ""), r"^www\.", "")
    return F.concat(host, F.regexp_replace(path_of(url), r"/+$", ""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as ``struct<name, verdict>``; else null."""
    chosen = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | F.endswith(host, F.lit(f".{rule.host}"))) & F.startswith(path, F.lit(rule.path))
        chosen = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _bits(key: Column, blocks: int) -> list[Column]:
    """The block of a key and one bit for each word of that block."""
    spread = F.xxhash64(F.lit(7), key)
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(spread, 6 * i).bitwiseAND(63).cast("int"))
            for i in range(WORDS)]
    return [F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block"), *[b.alias(f"w{i}") for i, b in enumerate(bits)]]


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """Blocked Bloom filter of the column ``key``: one row per used block."""
    words = [f"w{i}" for i in range(WORDS)]
    return keys.select(*_bits(F.col("key"), blocks)).groupBy("block").agg(*[F.bit_or(w).alias(w) for w in words])


def possible_hits(rows: DataFrame, bloom: DataFrame, blocks: int) -> DataFrame:
    """Rows whose ``key`` may be in the filter; none that is in it is lost."""
    words = [f"w{i}" for i in range(WORDS)]
    wanted = rows.select("*", F.struct(*_bits(F.col("key"), blocks)).alias("want"))
    hit = F.col("want.block") == F.col("block")
    for w in words:
        hit = hit & (F.col(f"want.{w}").bitwiseAND(F.col(w)) != 0)
    return wanted.join(F.broadcast(bloom), hit).select(*rows.columns)


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...], listed: DataFrame) -> DataFrame:
    """``pages`` plus ``host``, ``path``, ``rule``, ``verdict`` and ``listed``.

    The longest fitting rule decides; without one, pages whose canonical URL
    is in ``listed`` (column ``url``) are blocked and all others allowed.
    A null URL or one without ``://`` has neither host nor path and is
    allowed. Repeated pages and repeated list entries change nothing.
    """
    keys = stage(
        listed.select(canonical_url(F.col("url")).alias("key")).where("key <> ''").distinct(), "listed_urls"
    )
    blocks = min(MAX_BLOCKS, max(1, keys.count() // KEYS_PER_BLOCK))
    undecided = (
        pages.select("url").where(matching_rule(host_of(F.col("url")), path_of(F.col("url")), rules).isNull())
        .select(canonical_url(F.col("url")).alias("key")).where("key <> ''")
    )
    hits = possible_hits(undecided, bloom_filter(keys, blocks), blocks).distinct().join(keys, "key", "left_semi")
    hits = stage(hits, "listed_hits").select(F.col("key").alias("_key"))
    own = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict", "listed")]
    judged = (
        pages.select(*own, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
        .withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
        .withColumn("_url_key", F.when(F.col("_rule").isNull(), canonical_url(F.col("url"))))
        .join(hits, F.col("_url_key") == F.col("_key"), "left")
    )
    found = F.col("_key").isNotNull()
    verdict = F.coalesce("_rule.verdict", F.when(found, F.lit("block")).otherwise(F.lit("allow")))
    return judged.select(*own, "host", "path", F.col("_rule.name").alias("rule"), verdict.alias("verdict"), found.alias("listed"))
