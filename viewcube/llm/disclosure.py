"""Find and mask personal data and the terms that give it away.

Personal data with a fixed shape (mail and network addresses, card and phone
numbers) is found by pattern. Masking it is not enough when the words around
it still point to the same person: a term discloses an entity when knowing
the term removes most of the uncertainty about the entity. The corpus tells:
the disclosure of entity e by term t is PMI(e, t) / IC(e), estimated from the
documents that hold e, t, and both. It is 1 when t occurs only with e. One
independent document is left out of the estimate, so a term that was seen with
e only once, or only in copies of one text, says nothing.
Terms at or above a threshold are masked in every document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcube.llm import spans as sp
from viewcube.llm.common import stage
from viewcube.llm.components import connected_components
from viewcube.llm.near_dedup import similar_pairs
from viewcube.sources.tables import read_table

# The look-behinds and possessive repeats change no match; they keep the search
# linear in long runs of letters or digits.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-](?:(?<![A-Za-z0-9._%+-]{2})|(?<=\G.))[A-Za-z0-9._%+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?:(?<![0-9]{2})|(?<=\G.))[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9](?:[ ().-]*+[0-9]){9,14}+(?![ ().-]*+[0-9])",
}
NEEDS = {"email": "@", "phone": "+"}
KINDS = (*PATTERNS, "term")
LABELS = {"email": "[email]", "ip": "[address]", "card": "[card]", "phone": "[phone]", "term": "[term]"}
BYTE_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
LONG_ENOUGH = "length(term) >= 3"
COPY = 0.5  # shingle similarity from which texts count as copies
BANDS = 8


def _unit() -> Column:
    return F.struct(F.coalesce(F.col("doc_id"), F.lit(-1)).alias("id"), F.xxhash64("text").alias("tag"))


def personal_spans(text: Column) -> Column:
    """Pattern spans of all kinds, by start and then by kind."""
    found = {kind: sp.match_spans(text, pattern, kind, NEEDS.get(kind)) for kind, pattern in PATTERNS.items()}
    found["ip"] = F.filter(found["ip"], lambda s: F.rlike(s["value"], F.lit(BYTE_PARTS)))
    found["card"] = F.filter(
        found["card"], lambda s: F.call_function("luhn_check", F.regexp_replace(s["value"], "[ -]", ""))
    )
    return sp.ordered(list(found.values()), KINDS)


def _independent(holders: DataFrame) -> DataFrame:
    """``node`` and ``root`` of each text: copies of one text share a root.

    Texts that agree in a pair of minwise hashes are compared by their
    five-word shingles with the first text of that pair.
    """
    words = F.filter(F.split("bare", r"[^\p{L}\p{N}]+"), lambda w: w != "")
    runs = holders.select("node", words.alias("words")).select(
        "node",
        F.array_distinct(
            F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - 4, F.lit(1))), lambda i: F.xxhash64(F.slice("words", i, F.lit(5))))
        ).alias("shingles"),
    )
    runs = stage(runs, "entity_shingles")

    def least(seed: int) -> Column:
        return F.array_min(F.transform("shingles", lambda x: F.xxhash64(x, F.lit(seed))))

    buckets = F.array(*[F.xxhash64(least(2 * band), least(2 * band + 1), F.lit(band)) for band in range(BANDS)])
    banded = stage(runs.select("node", F.explode(buckets).alias("bucket")), "entity_buckets")
    centers = banded.groupBy("bucket").agg(F.min("node").alias("center"))
    pairs = stage(banded.join(centers, "bucket").where("node <> center").select("node", "center").distinct(), "entity_pairs")
    roots = connected_components(similar_pairs(pairs, runs, COPY).toDF("a", "b"))
    return holders.select("node").join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))


def disclosing_terms(texts: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Terms that reveal a protected entity: ``term`` and ``disclosure``.

    ``texts`` holds ``unit`` and ``text``. A term counts for an entity wherever
    it stands in the same document. Of all independent documents with the term,
    save one with both, the share that holds the entity gives the disclosure.
    """
    entity = texts.select(F.xxhash64("unit").alias("node"), F.explode(personal_spans(F.col("text"))).alias("s"))
    entity = stage(entity.select("node", F.lower("s.value").alias("entity")).distinct(), "entities")
    entity_docs = stage(entity.groupBy("entity").agg(F.count("*").alias("with_entity")).where("with_entity > 1"), "entity_documents")
    wanted = stage(entity.join(entity_docs, "entity", "left_semi"), "shared_entities")
    bare = F.col("text")
    for pattern in PATTERNS.values():
        bare = F.regexp_replace(bare, pattern, " ")
    holders = (
        texts.select(F.xxhash64("unit").alias("node"), "text")
        .join(wanted.select("node").distinct(), "node", "left_semi")
        .select("node", F.lower(bare).alias("bare"))
        .dropDuplicates(["node"])
    )
    holders = stage(holders, "texts_with_entities")
    rooted = stage(wanted.join(_independent(holders), "node"), "independent_texts")
    # An entity of one independent document has no other to learn from.
    several = rooted.groupBy("entity").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    together = (
        rooted.join(several, "entity", "left_semi")
        .join(holders.select("node", F.explode(_terms(F.col("bare"))).alias("term")).where(LONG_ENOUGH), "node")
        .groupBy("entity", "term", "root").agg(F.count("*").alias("docs"))
        .groupBy("entity", "term").agg(F.count("*").alias("seen"), F.sum("docs").alias("both"))
        .where("seen > 1")
    )
    together = stage(together, "terms_with_entities")
    # Counted before the join below, so that each task shuffles a term once, not once a document.
    term_docs = texts.select(F.explode(_terms(F.lower("text"))).alias("term")).where(LONG_ENOUGH).groupBy("term").agg(F.count("*").alias("with_term"))
    total = texts.agg(F.count("*").alias("total"))
    information = F.log2(F.col("total") / F.col("with_entity"))
    independent = F.col("seen") * F.greatest("with_term", "both") / F.col("both")
    pmi = information + F.log2((F.col("seen") - 1) / (independent - 1))
    return (
        together.join(entity_docs, "entity").join(term_docs, "term").join(F.broadcast(total), F.lit(True))
        .where(information > 0)
        .groupBy("term").agg(F.max(pmi / information).alias("disclosure"))
        .where(F.col("disclosure") >= threshold)
    )


def _terms(text: Column) -> Column:
    """Distinct runs of letters; callers drop the short ones."""
    return F.array_distinct(F.split(text, r"\P{L}+"))


def find_disclosures(docs: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``docs`` plus ``spans``: personal data and the terms that reveal it.

    Null texts hold no spans. Terms inside a pattern span are not reported
    again. Rows stay one to one, whatever repeats among them.
    """
    texts = docs.select(_unit().alias("unit"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    terms = stage(disclosing_terms(texts, threshold), "disclosing_terms")
    revealed = (
        texts.select("unit", F.explode(_terms(F.lower("text"))).alias("term"))
        .join(terms, "term")
        .groupBy("unit").agg(F.array_join(F.array_sort(F.collect_set("term")), "|").alias("_terms"))
    )
    revealed = stage(revealed, "documents_with_terms").withColumnRenamed("unit", "_unit")
    text = F.coalesce(F.col("text"), F.lit(""))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.col("_terms"), F.lit(r")(?!\p{L})"))
    named = F.when(F.col("_terms").isNotNull(), sp.match_spans(text, pattern, "term")).otherwise(F.array().cast(sp.SPANS))
    fresh = F.filter("_named", lambda t: ~F.exists("_base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    return (
        docs.join(revealed, _unit() == F.col("_unit"), "left")
        .withColumn("_base", personal_spans(text))
        .withColumn("_named", named)
        .select(
            *[F.col(f"`{c}`") for c in docs.columns if c != "spans"],
            F.when(F.size("_named") == 0, F.col("_base")).otherwise(sp.ordered([F.col("_base"), fresh], KINDS)).alias("spans"),
        )
    )


def sanitize(docs: DataFrame, threshold: float = 0.9, labels: dict[str, str] | None = None) -> DataFrame:
    """``docs`` with personal data and disclosing terms generalised to the
    labels of their kinds; an empty label removes the span instead."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return find_disclosures(docs, threshold).withColumn("text", sp.replaced(text, F.col("spans"), labels or LABELS))


def personal_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: counts of personal data and where each span lies."""
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["kind"] != "term")
    return find_disclosures(read_table(spark, base_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        *[sp.count_kind(spans, kind).alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(sp.written(base), 256).alias("base_sha256"),
        sp.written(spans).alias("spans"),
        sp.count_kind(spans, "term").alias("n_term"),
    )
