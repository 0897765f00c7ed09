"""Text spans as column expressions: find, order, write down and replace.

A span is ``struct<start, end, kind, value>`` in code points, end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,kind:string,value:string>>"
BLOCK = 512


def match_spans(text: Column, pattern: str | Column, kind: str, needs: str | None = None) -> Column:
    """All leftmost, non-overlapping matches of a regular expression; texts
    without the plain string ``needs`` are not searched.

    Spark has no function for match positions. The text between two matches
    is what ``split`` returns, so running lengths give the positions.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    values = F.regexp_extract_all(text, pattern, F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), values.alias("value"))
    found = F.filter(pairs, lambda p: p["value"].isNotNull())
    empty = F.array().cast(SPANS)

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def add_block(done: Column, block: Column) -> Column:
        own = F.aggregate(block, F.struct(done["at"].alias("at"), empty.alias("spans")), add)
        return F.struct(own["at"].alias("at"), F.concat(done["spans"], own["spans"]).alias("spans"))

    def cut(pairs: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(pairs), F.lit(1)), F.lit(BLOCK))
        return F.transform(firsts, lambda first: F.slice(pairs, first, F.lit(BLOCK)))

    # Adding to a list copies it, so long lists are built from blocks. The list
    # of one element makes Spark search the text once, not once a block.
    blocks = F.transform(F.array(found), cut)[0]
    begin = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    found = F.aggregate(blocks, begin, add_block, lambda done: done["spans"])
    worth = F.rlike(text, pattern) if needs is None else F.contains(text, F.lit(needs)) & F.rlike(text, pattern)
    return F.when(worth, found).otherwise(empty)


def ordered(spans: list[Column], kinds: tuple[str, ...]) -> Column:
    """Spans of several kinds by start, then by the order of ``kinds``."""
    rank = F.array(*[F.lit(k) for k in kinds])
    keyed = F.transform(
        F.concat(*spans), lambda s: F.struct(s["start"], F.array_position(rank, s["kind"]).alias("rank"), s["end"], s.alias("s"))
    )
    return F.transform(F.array_sort(keyed), lambda k: k["s"])


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def replaced(text: Column, spans: Column, labels: dict[str, str]) -> Column:
    """The text with every span replaced by the label of its kind; of
    overlapping spans the first gives the label."""
    label = F.create_map(*[F.lit(x) for pair in labels.items() for x in pair])

    def cut(done: Column, span: Column) -> Column:
        before = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        fresh = span["start"] >= done["at"]
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(done["out"], before, label[span["kind"]])).otherwise(done["out"]).alias("out"),
        )

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(
        spans, begin, cut, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    )
