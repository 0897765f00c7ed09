"""Recognise licences by the order of their sentences.

Every sentence of a document is normalised and looked up in a table of known
licence sentences. A licence is recognised when the sentences of one of its
rules follow each other in order, with or without others in between. A
copyright line inside a notice or other wrapping therefore does no harm,
while single sentences that several licences share prove nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcube.llm.common import stage
from viewcube.sources.tables import read_table

# Known licence sentences by identifier.
SENTENCES = {
    "mit-ref": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial "
    "portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "as-is": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
    "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "isc-as-is": 'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE '
    "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission.",
    "apache-ref": "Licensed under the Apache License, Version 2.0.",
    "apache-header": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-comply": "you may not use this file except in compliance with the License.",
    "gpl-ref": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
    "option) any later version.",
    "gpl-hope": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;",
    "cc-by-nc-ref": "Licensed under CC BY-NC 4.0.",
    "cc-by-ref": "Licensed under CC BY 4.0.",
    "cc-by-sa-ref": "Licensed under CC BY-SA 4.0.",
}

# Rules: licence, then its sentences in order. Where a longer rule matches, it
# replaces a shorter one that matches some of the same sentences.
RULES = (
    ("MIT", ("mit-ref",)),
    ("MIT", ("mit-licensed",)),
    ("MIT", ("mit-grant", "mit-notice", "as-is")),
    ("ISC", ("isc-grant", "isc-as-is")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("Apache-2.0", ("apache-ref",)),
    ("Apache-2.0", ("apache-header", "apache-comply")),
    ("GPL-3.0", ("gpl-ref",)),
    ("GPL-3.0-or-later", ("gpl-free", "gpl-hope")),
    ("CC-BY-NC-4.0", ("cc-by-nc-ref",)),
    ("CC-BY-4.0", ("cc-by-ref",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-ref",)),
)

SENTENCE_END = r"(?<=[.!?:;])\s+"
# Lines without letters and digits part paragraphs, also inside comments.
PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*\n"
# Every known sentence holds one of these; other texts need no reading.
CUES = r"(?i)licen[cs]e|permi|redistribut|warrant|endorse"


def plain_words(text: Column) -> Column:
    """Lower-cased words parted by single spaces."""
    return F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def sentence_parts(sentences: dict[str, str]) -> dict[str, list[str]]:
    """The plain words of each known sentence, cut where texts are cut."""
    return {
        name: [re.sub(r"[\W_]+", " ", part.lower()).strip() for part in re.split(SENTENCE_END, wording)]
        for name, wording in sentences.items()
    }


def find_license_sentences(docs: DataFrame, sentences: dict[str, str], cues: str) -> DataFrame:
    """Parts of known sentences: ``doc_id``, ``pos`` and ``part``, its plain words.

    Notices stand on lines of their own, while full licence texts wrap their
    sentences over several lines. Each text is therefore read both ways, by
    line and as running text. ``pos`` counts the letters and digits up to the
    end of the part, so it is the same in both readings.
    """
    known = F.array(*[F.lit(part) for part in sorted({part for parts in sentence_parts(sentences).values() for part in parts})])
    text = F.col("text")
    readings = F.array(F.split(text, rf"\n|{SENTENCE_END}"), F.split(text, rf"{PARAGRAPH_END}|{SENTENCE_END}"))
    pieces = docs.where(F.rlike(text, F.lit(cues))).select("doc_id", F.explode(readings).alias("pieces"))
    words = pieces.select("doc_id", F.transform("pieces", plain_words).alias("words"))
    # Item numbers do not belong to a sentence.
    parts = F.transform("words", lambda w, i: F.struct(i.alias("i"), F.regexp_replace(w, r"^(?:[0-9]{1,2}|[a-z]) ", "").alias("part")))
    found = words.select("doc_id", "words", F.filter(parts, lambda p: F.array_contains(known, p["part"])).alias("found"))

    def end(p: Column) -> Column:
        until = F.slice("words", F.lit(1), p["i"] + 1)
        return F.aggregate(until, F.lit(0), lambda total, w: total + F.length(F.replace(w, F.lit(" "), F.lit(""))))

    placed = F.transform("found", lambda p: F.struct(end(p).alias("pos"), p["part"].alias("part")))
    return found.where(F.size("found") > 0).select("doc_id", F.inline(placed))


def scan_licenses(
    docs: DataFrame,
    sentences: dict[str, str] = SENTENCES,
    rules: tuple[tuple[str, tuple[str, ...]], ...] = RULES,
    cues: str = CUES,
) -> DataFrame:
    """One row per document and licence: ``doc_id``, ``license``, ``times``
    (how often its most frequent rule fits) and ``sentences`` (of the longest
    rule that fits).

    Documents without a known licence, and rows without an id or text, give
    no row. Sentences and rules are arguments, not tables, so they are always
    small. Only texts that match ``cues`` are read; own sentences need own cues.
    """
    parts = sentence_parts(sentences)
    rule_rows = []
    for name, ids in rules:
        wanted = [part for i in ids for part in parts[i]]
        rule_rows.append(
            F.struct(
                F.lit(name).alias("license"), F.array(*map(F.lit, ids)).alias("ids"),
                F.lit(wanted[0]).alias("part"), F.array(*map(F.lit, wanted)).alias("wanted"),
            )
        )
    rule_table = docs.sparkSession.range(1).select(F.inline(F.array(*rule_rows)))
    found = stage(find_license_sentences(docs.where("doc_id is not null"), sentences, cues).distinct(), "license_sentences")
    ordered = found.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("pos", "part"))).alias("seen"))
    starts = ordered.select("doc_id", "seen", F.explode("seen").alias("start")).select("doc_id", "seen", "start.*")
    # A text ends where the next one with the same first sentence starts.
    places = F.expr(
        """aggregate(slice(wanted, 2, size(wanted)), array(pos), (at, w) -> concat(at, array(
               array_min(transform(filter(own, s -> s.part = w and s.pos > element_at(at, -1)), s -> s.pos)))))"""
    )
    following = F.expr("array_min(transform(filter(seen, s -> s.part = part and s.pos > pos), s -> s.pos))")
    matched = (
        starts.withColumn("next", following)
        .withColumn("own", F.expr("filter(seen, s -> s.pos >= pos and (next is null or s.pos < next))"))
        .join(F.broadcast(rule_table), "part")
        .select("doc_id", "license", "ids", "pos", places.alias("places"))
        .where(F.element_at("places", -1).isNotNull())
    )
    matched = stage(matched, "license_matches")
    covering = matched.select("doc_id", F.explode("places").alias("pos"), "places").groupBy("doc_id", "pos")
    covering = covering.agg(F.collect_set("places").alias("others"))
    longer = F.exists("others", lambda o: (F.size(o) > F.size("places")) & (F.size(F.array_except("places", o)) == 0))
    return (
        matched.join(covering, ["doc_id", "pos"]).where(~longer)
        .groupBy("doc_id", "license", "ids").agg(F.count("*").alias("times"))
        .groupBy("doc_id", "license")
        .agg(F.max("times").alias("times"), F.max_by("ids", F.size("ids")).alias("sentences"))
    )


def license_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences named or quoted in the documents."""
    return scan_licenses(read_table(spark, base_dir, "documents").select("doc_id", "text"))
