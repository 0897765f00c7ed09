"""Score texts for toxicity with two class-conditional language models.

One Kneser-Ney model is learned from texts labelled toxic, one from all other
labelled texts. Both predict the next letter of a word from the letters before
it, so inflected and invented forms of a word share what is known of their
stem. Where a class has seen little, its model backs off to continuation counts
that both classes share; these cancel out, so a rare word says nothing about
the class. A text's score is its log-likelihood ratio per word, mapped to a
probability on labelled texts that the models have not seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcube.llm.common import sent_if_few, stage, unit_doc_id, unit_key
from viewcube.llm.words import STEP, TOGETHER, mix
from viewcube.sources.tables import read_table

ORDER = 6
DISCOUNT = 0.75
PAD, END = "\x01", "\x02"
FOLDS = 5
COMMON = 1_000_000
MODEL_ROWS = 12_000_000  # letter runs that a task may hold, 12 bytes each
LABEL_ROWS = 4_000_000  # labels sent to every executor, about 32 bytes each; more are joined by a shuffle
RATED = 10_000  # words rated at once; each letter takes about 100 bytes meanwhile
WORD = r"[\p{L}\p{M}\p{N}_]+"
FEATURES = ("mean_ratio", "peak_ratio", "log_words")


def fold_of(doc_id: Column) -> Column:
    """Repeatable fold of a document; fold 0 is never learned from."""
    return (F.crc32(doc_id.cast("string")) % FOLDS).cast("int")


def _words(text: Column) -> Column:
    """Lower-case words; the first and last may be empty."""
    return F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}_]+")


def _letter_runs(word: Column, order: int) -> Column:
    """The run of ``order`` letters that ends at each letter and at the end of a word."""
    padded = F.concat(F.lit(PAD * (order - 1)), word, F.lit(END))
    return F.transform(F.sequence(F.lit(1), F.length(word) + 1), lambda i: F.substring(padded, i, F.lit(order)))


def letter_grams(labelled: DataFrame, order: int = ORDER) -> DataFrame:
    """Counts of every run of ``order`` letters per class: ``gram``, ``t``, ``o``.

    ``labelled`` holds ``text`` and ``toxic``. Words are counted first, so
    only different words are cut into letters.
    """
    words = (
        labelled.select("toxic", F.explode(_words(F.col("text"))).alias("word"))
        .where("word <> ''")
        .groupBy("word")
        .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("o"))
    )
    return (
        words.select("t", "o", F.explode(_letter_runs(F.col("word"), order)).alias("gram"))
        .groupBy("gram")
        .agg(F.sum("t").alias("t"), F.sum("o").alias("o"))
    )


def log_ratios(grams: DataFrame, order: int = ORDER, discount: float = DISCOUNT) -> DataFrame:
    """Log-likelihood ratio toxic to ordinary: ``key`` and ``ratio``.

    A key of ``order`` letters is a seen run. A key one letter shorter is a
    context, for runs that were never seen after it. Unknown contexts have no
    row: both classes then use the shared counts and the ratio is 0.
    """
    head = F.substring(F.col("gram"), 1, order - 1)
    tail = F.substring(F.col("gram"), 2, order - 1)
    middle = F.substring(F.col("gram"), 2, order - 2)
    parts = stage(grams.select("gram", "t", "o", head.alias("head"), tail.alias("tail"), middle.alias("middle")), "grams")
    contexts = parts.groupBy("head").agg(
        F.sum("t").alias("all_t"), F.sum("o").alias("all_o"),
        F.count_if(F.col("t") > 0).alias("kinds_t"), F.count_if(F.col("o") > 0).alias("kinds_o"),
    )
    shared = parts.groupBy("tail").agg(F.count("*").alias("before"), F.first("middle").alias("middle"))
    level = shared.groupBy("middle").agg(F.sum("before").alias("before_all"))
    shared = shared.join(level, "middle").select("tail", (F.col("before") / F.col("before_all")).alias("p"))

    def log_p(c: str, p: Column) -> Column:
        seen = F.greatest(F.col(c) - discount, F.lit(0.0)) + discount * F.col(f"kinds_{c}") * p
        return F.log(F.when(F.col(f"all_{c}") > 0, seen / F.col(f"all_{c}")).otherwise(p))

    def log_backoff(c: str) -> Column:
        return F.log(F.when(F.col(f"all_{c}") > 0, discount * F.col(f"kinds_{c}") / F.col(f"all_{c}")).otherwise(F.lit(1.0)))

    runs = parts.join(contexts, "head").join(shared, "tail")
    runs = runs.select(F.col("gram").alias("key"), (log_p("t", F.col("p")) - log_p("o", F.col("p"))).alias("ratio"))
    unseen = contexts.select(F.col("head").alias("key"), (log_backoff("t") - log_backoff("o")).alias("ratio"))
    return runs.unionByName(unseen)


def _gather(rows: DataFrame, owner: str, key: str, table: DataFrame, common: int) -> DataFrame:
    """``total``, ``peak`` and number (``n``) of the ratios of each owner's keys.

    ``table`` holds ``key``, ``ratio`` and ``uses``, its number of ``rows``. A
    frequent key would fill a task of its own, so keys with at least one in
    ``common`` rows, of which there are never more than ``common``, are sent to
    every task. Only the rows of the others are shuffled.
    """
    size = table.agg(F.count("*").alias("keys"), F.sum("uses").alias("uses")).first()
    if size["keys"] <= common:
        parts = [rows.join(F.broadcast(table), key)]
    else:
        often = F.col("uses") * common >= size["uses"]
        frequent, rare = table.where(often), table.where(~often)
        others = rows.join(F.broadcast(frequent.select(key)), key, "left_anti")
        parts = [rows.join(F.broadcast(frequent), key), others.join(rare, key)]
    sums = [p.groupBy(owner).agg(F.sum("ratio").alias("total"), F.max("ratio").alias("peak"), F.count("*").alias("n")) for p in parts]
    if len(sums) == 1:
        return sums[0]
    return sums[0].unionByName(sums[1]).groupBy(owner).agg(F.sum("total").alias("total"), F.max("peak").alias("peak"), F.sum("n").alias("n"))


def word_ratios(words: DataFrame, model: DataFrame, common: int = COMMON) -> DataFrame:
    """Log-likelihood ratio of each word, the sum over its letters: ``word``, ``ratio``."""
    runs = words.select("word", F.explode(_letter_runs(F.col("word"), ORDER)).alias("gram"))
    seen = model.select(F.col("key").alias("gram"), F.col("ratio").alias("seen"))
    contexts = model.select(F.col("key").alias("head"), F.col("ratio").alias("unseen"))
    grams = (
        runs.groupBy("gram").agg(F.count("*").alias("uses"))
        .join(seen, "gram", "left")
        .withColumn("head", F.substring(F.col("gram"), 1, ORDER - 1))
        .join(contexts, "head", "left")
        .select("gram", "uses", F.coalesce("seen", "unseen", F.lit(0.0)).alias("ratio"))
    )
    return _gather(runs, "word", "gram", stage(grams, "run_ratios"), common).select("word", F.col("total").alias("ratio"))


def _hash_runs(letters: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` letters."""
    count = max(0, len(letters) - width + 1)
    total = np.full(count, width, np.uint64)
    for i in range(width):
        total = mix((total + STEP) ^ letters[i : i + count])
    return total


def _letters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


def _hash_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Model rows with a hash in place of each key."""
    for batch in batches:
        keys, ratios = batch["key"].to_pylist(), batch["ratio"].to_numpy()
        for width in (ORDER - 1, ORDER):
            own = [i for i, key in enumerate(keys) if len(key) == width]
            hashes = _hash_runs(_letters("".join(keys[i] for i in own)), width)[::width].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(ratios[own].astype(np.float32))], ["key", "ratio"])


def _look_up(table: tuple[np.ndarray, np.ndarray], hashes: np.ndarray) -> np.ndarray:
    """The ratio of each hash, NaN where the model has none."""
    keys, ratios = table
    if not len(keys):
        return np.full(len(hashes), np.nan)
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    return np.where(keys[at] == hashes, ratios[at], np.nan).astype(float)


def _rate_words(words: list[str], table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Log-likelihood ratio of each word, the sum over its letters."""
    if len(words) > RATED:
        return np.concatenate([_rate_words(words[i : i + RATED], table) for i in range(0, len(words), RATED)])
    if not words:
        return np.zeros(0)
    lead = PAD * (ORDER - 1)
    letters = _letters("".join(f"{lead}{word}{END}" for word in words))
    value = _look_up(table, _hash_runs(letters, ORDER))
    unseen = np.isnan(value)
    value[unseen] = np.nan_to_num(_look_up(table, _hash_runs(letters[:-1], ORDER - 1)[unseen]))
    value[letters[ORDER - 1 :] == ord(PAD)] = 0.0  # runs across two words
    length = np.fromiter(map(len, words), int, len(words)) + ORDER
    return np.add.reduceat(value, np.cumsum(length) - length)


def _rate_texts(table: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sum and peak of the word ratios of each text, and its number of words."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["words"].flatten().dictionary_encode()
            different = words.dictionary.to_pylist()
            filled = np.array([word != "" for word in different], bool)
            ratio = np.where(filled, _rate_words(different, table.value), 0.0)
            code, sizes = words.indices.to_numpy(), batch["words"].value_lengths().to_numpy()
            ends = np.cumsum(sizes)
            for start in range(0, len(sizes), TOGETHER):
                own = sizes[start : start + TOGETHER]
                used = code[ends[start] - sizes[start] : ends[start + len(own) - 1]]
                text = np.repeat(np.arange(len(own)), own)
                peak = np.zeros(len(own))
                np.maximum.at(peak, text, ratio[used])
                columns = [np.bincount(text, ratio[used], len(own)), peak, np.bincount(text, filled[used], len(own)).astype(np.int64)]
                yield pa.RecordBatch.from_arrays([batch["unit"].slice(start, len(own)), *map(pa.array, columns)], ["unit", "total", "peak", "words"])

    return rate


def _rate_in_place(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Rate the words of each text where it is read, with the whole model at hand."""
    rows = model.mapInArrow(_hash_keys, "key long, ratio float").toArrow()
    keys, ratios = rows["key"].to_numpy().view(np.uint64), rows["ratio"].to_numpy()
    order = np.argsort(keys)
    table = docs.sparkSession.sparkContext.broadcast((keys[order], ratios[order]))
    words = docs.select("unit", _words(F.coalesce("text", F.lit(""))).alias("words"))
    return words.mapInArrow(_rate_texts(table), "unit string, total double, peak double, words long")


def _rate_by_join(docs: DataFrame, model: DataFrame, common: int) -> DataFrame:
    """Rate every different word of the corpus once; texts then look their words up."""
    text = F.coalesce(F.col("text"), F.lit(""))
    tokens = docs.select("unit", F.explode(_words(text)).alias("word")).where("word <> ''")
    words = stage(tokens.groupBy("word").agg(F.count("*").alias("uses")), "words")
    rated = stage(words.join(word_ratios(words, model, common), "word"), "word_ratios")
    found = _gather(tokens, "unit", "word", rated, common)
    sizes = docs.select("unit", F.regexp_count(text, F.lit(WORD)).alias("words"))
    # Rows with equal id and text share a unit, so their words were added up together.
    return sizes.join(found, "unit", "left").select(
        "unit", (F.col("total") / F.col("n") * F.col("words")).alias("total"), "peak", "words"
    )


def text_ratios(docs: DataFrame, model: DataFrame, common: int = COMMON, model_rows: int = MODEL_ROWS) -> DataFrame:
    """``FEATURES`` per row of ``docs``, by its ``unit``.

    A word's ratio always comes from all of its letters. A model of at most
    ``model_rows`` rows is sent to every task, and no word is shuffled. A
    larger one is joined with the corpus's different words, and ``common``
    bounds what a task then holds of the ratios. Neither bound changes a result
    beyond rounding.
    """
    rated = _rate_in_place(docs, model) if model.count() <= model_rows else _rate_by_join(docs, model, common)
    whole = rated.select(
        "unit",
        F.coalesce(F.col("total") / F.nullif("words", F.lit(0)), F.lit(0.0)).alias("mean_ratio"),
        F.greatest("peak", F.lit(0.0)).alias("peak_ratio"),
        F.log1p("words").alias("log_words"),
    )
    return stage(whole, "text_ratios")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``unit``, ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` per document.

    ``labels`` holds ``doc_id`` and ``toxic``. Fold 0 is never learned from,
    folds 1 to 3 give the models' counts, fold 4 the map to a probability.
    Texts without words get the score of a text with nothing to hold against
    it. Without labels of both classes to learn from, every score is 0.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    known = stage(known, "known_labels")
    taught = known.where(fold_of(F.col("doc_id")).between(1, FOLDS - 2))
    if taught.count() <= LABEL_ROWS:
        taught = F.broadcast(taught)  # saves a shuffle of the texts
    learned = docs.select("doc_id", "text").join(taught, "doc_id").select("text", "toxic")
    model = stage(log_ratios(letter_grams(learned)), "toxicity_model")
    units = docs.select("doc_id", unit_key().alias("unit"), "text")
    ratios = text_ratios(units, model)
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        ratios.withColumn("doc_id", unit_doc_id())
    )
    fit_rows = rows.join(known, "doc_id").where(fold_of(F.col("doc_id")) == FOLDS - 1)
    classes = fit_rows.agg(F.count_distinct("toxic")).first()[0]
    if classes == 2:
        scored = LogisticRegression(labelCol="toxic", regParam=1e-4).fit(fit_rows).transform(rows)
        score = vector_to_array("probability")[1]
    else:
        scored, score = rows, F.lit(0.0)
    held_out = F.coalesce(fold_of(F.col("doc_id")) == 0, F.lit(False))
    return scored.select("unit", "doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those predicted toxic."""
    toxic = score_toxicity(docs, labels).where("predicted = 1").select(F.col("unit").alias("_unit")).distinct()
    return docs.join(sent_if_few(stage(toxic, "toxic_documents")), unit_key() == F.col("_unit"), "left_anti")


def toxicity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels table."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return score_toxicity(docs, read_table(spark, base_dir, "labels")).drop("unit")
