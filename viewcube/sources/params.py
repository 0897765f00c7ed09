"""Parameter tables parsed from stored JSON documents.

The documents arrive as rows ``(doc_name, body)``. Each loader parses the
body with ``from_json`` or the JSON path functions and explodes it into a
small relational table, so that model code can join to it. All loaders
tolerate malformed documents: a body that does not parse yields no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewcube.functions.text import normalize_genre

GENRE_DECAY_DOC = "genre_decay.json"
PLATFORM_WEIGHTS_DOC = "platform_weights.json"
WATCHTIME_DOC = "watchtime_config.json"
AVAILABILITY_PREFIX = "streaming_lookup_"

# Built-in genre decay: weekly decay rate and long-run floor per genre.
DEFAULT_GENRE_DECAY = [
    ("reality_tv", 0.08, 0.15),
    ("documentary", 0.12, 0.10),
    ("drama", 0.15, 0.05),
    ("action", 0.18, 0.04),
    ("comedy", 0.22, 0.03),
    ("horror", 0.25, 0.02),
    ("thriller", 0.20, 0.035),
    ("sci_fi", 0.17, 0.045),
    ("romance", 0.19, 0.04),
    ("animation", 0.14, 0.08),
    ("family", 0.10, 0.12),
    ("crime", 0.16, 0.05),
    ("mystery", 0.18, 0.04),
    ("fantasy", 0.16, 0.06),
    ("default", 0.15, 0.05),
]
DEFAULT_LAMBDA_DAILY = 0.015
DEFAULT_BASELINE = 0.05

_NUMBER = r"^\s*-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"


def _doc(docs: DataFrame, name: str) -> DataFrame:
    return docs.filter(F.col("doc_name") == name).select("body")


def load_genre_decay(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Genre decay parameters: built-in rows replaced by the document's.

    Output ``(genre, weekly_rate, floor, source)``, one row per genre. A
    file genre key is normalised (lower case, spaces and '-' as '_'); when two
    keys normalise alike the later one in the document wins.
    """
    schema = "struct<genres: map<string, struct<lambda_daily: double, baseline_B: double>>>"
    file_rows = (
        _doc(docs, GENRE_DECAY_DOC)
        .select(F.from_json("body", schema).alias("doc"))
        .select(F.posexplode(F.map_entries("doc.genres")).alias("pos", "e"))
        .select(
            normalize_genre(F.col("e.key")).alias("genre"),
            (F.lit(7.0) * F.coalesce(F.col("e.value.lambda_daily"), F.lit(DEFAULT_LAMBDA_DAILY))).alias("weekly_rate"),
            F.coalesce(F.col("e.value.baseline_B"), F.lit(DEFAULT_BASELINE)).alias("floor"),
            F.lit("file").alias("source"),
            F.col("pos").alias("priority"),
        )
    )
    # Rows of a literal array: Spark knows that they are few and broadcasts them.
    rows = F.array(*[
        F.struct(F.lit(g).alias("genre"), F.lit(r).alias("weekly_rate"), F.lit(f).alias("floor"), F.lit("default").alias("source"), F.lit(-1).alias("priority"))
        for g, r, f in DEFAULT_GENRE_DECAY
    ])
    defaults = spark.range(1).select(F.inline(rows))
    w = Window.partitionBy("genre").orderBy(F.desc("priority"))
    return (
        defaults.unionByName(file_rows)
        .withColumn("_rn", F.row_number().over(w))
        .filter("_rn = 1")
        .select("genre", "weekly_rate", "floor", "source")
    )


def _share_value(v):
    is_obj = F.ltrim(v).startswith("{")
    obj_value = F.coalesce(F.get_json_object(v, "$.normalized_percent").try_cast("double"), F.lit(0.0))
    num_value = F.when(v.rlike(_NUMBER), v.try_cast("double"))
    return F.when(is_obj, obj_value).otherwise(num_value)


def load_platform_shares(docs: DataFrame) -> DataFrame:
    """Country-by-platform market shares ``(country, platform, share)``.

    A value is a bare number or an object holding ``normalized_percent``
    (0 when absent); the share is that percentage over 100. Country keys that
    start with '_' are notes and are skipped. Names stay as written.
    """
    schema = "struct<platform_market_share_by_country: map<string, struct<platforms: map<string, string>>>>"
    return (
        _doc(docs, PLATFORM_WEIGHTS_DOC)
        .select(F.from_json("body", schema).alias("doc"))
        .select(F.explode("doc.platform_market_share_by_country").alias("country", "c"))
        .filter(~F.col("country").startswith("_"))
        .select("country", F.explode("c.platforms").alias("platform", "v"))
        .select("country", "platform", (_share_value(F.col("v")) / F.lit(100.0)).alias("share"))
        .filter(F.col("share").isNotNull())
    )


def load_genre_affinity(docs: DataFrame) -> DataFrame:
    """Genre-by-platform affinity ``(genre, platform, affinity, is_default)``.

    The inner key '_default' gives the genre's fallback row (null platform,
    ``is_default`` true); other keys starting with '_' and non-numeric values
    are skipped.
    """
    schema = "struct<genre_platform_affinity: map<string, map<string, string>>>"
    rows = (
        _doc(docs, PLATFORM_WEIGHTS_DOC)
        .select(F.from_json("body", schema).alias("doc"))
        .select(F.explode("doc.genre_platform_affinity").alias("genre", "m"))
        .select("genre", F.explode("m").alias("key", "v"))
        .filter((F.col("key") == "_default") | ~F.col("key").startswith("_"))
        .filter(F.col("v").rlike(_NUMBER))
    )
    is_default = F.col("key") == "_default"
    return rows.select(
        "genre",
        F.when(~is_default, F.col("key")).alias("platform"),
        F.col("v").try_cast("double").alias("affinity"),
        is_default.alias("is_default"),
    )


def load_availability(docs: DataFrame) -> DataFrame:
    """Platforms each country's availability list names ``(country, platforms)``.

    Documents are named ``streaming_lookup_XX.json``; the country is ``XX``
    upper-cased. Platforms are the keys of the ``platforms`` object when it
    exists, else the root keys other than ``metadata``. A document that does
    not parse is skipped; an empty list is kept.
    """
    pattern = r"^streaming_lookup_(.+)\.json$"
    named = docs.filter(F.col("doc_name").rlike(pattern))
    platforms_obj = F.get_json_object("body", "$.platforms")
    root_keys = F.json_object_keys("body")
    keys = F.when(
        F.array_contains(root_keys, "platforms"), F.json_object_keys(platforms_obj)
    ).otherwise(F.filter(root_keys, lambda k: k != "metadata"))
    return (
        named.select(
            F.upper(F.regexp_extract("doc_name", pattern, 1)).alias("country"),
            root_keys.alias("_root"),
            keys.alias("platforms"),
        )
        .filter(F.col("_root").isNotNull() & F.col("platforms").isNotNull())
        .select("country", F.array_sort("platforms").alias("platforms"))
    )


def load_duration_rules(docs: DataFrame) -> DataFrame:
    """Ordered view-duration rules and subscriber-ratio thresholds.

    Output ``(kind, key, position, minutes, warning, absolute_max)``. Title
    rules keep their order in the document (``position``), because the first
    substring match wins. Genre and content-type rules prefer the effective
    view duration to the average runtime.
    """
    dur = "map<string, struct<effective_view_duration_min: double, avg_runtime_min: double>>"
    schema = (
        "struct<title_specific_overrides: map<string, string>, "
        f"genre_durations: {dur}, content_type_durations: {dur}, "
        "subscriber_sanity_checks: map<string, struct<warning_threshold: double, absolute_max: double>>>"
    )
    doc = _doc(docs, WATCHTIME_DOC).select(F.from_json("body", schema).alias("d"))
    v = F.col("e.value")
    title_minutes = F.when(
        F.ltrim(v).startswith("{"), F.get_json_object(v, "$.runtime_min").try_cast("double")
    ).otherwise(F.when(v.rlike(_NUMBER), v.try_cast("double")))
    titles = doc.select(F.posexplode(F.map_entries("d.title_specific_overrides")).alias("position", "e")).select(
        F.lit("title").alias("kind"),
        F.col("e.key").alias("key"),
        F.col("position").cast("int").alias("position"),
        title_minutes.alias("minutes"),
        F.lit(None).cast("double").alias("warning"),
        F.lit(None).cast("double").alias("absolute_max"),
    )

    def durations(field: str, kind: str) -> DataFrame:
        return doc.select(F.posexplode(F.map_entries(f"d.{field}")).alias("position", "e")).select(
            F.lit(kind).alias("kind"),
            F.col("e.key").alias("key"),
            F.col("position").cast("int").alias("position"),
            F.coalesce("e.value.effective_view_duration_min", "e.value.avg_runtime_min").alias("minutes"),
            F.lit(None).cast("double").alias("warning"),
            F.lit(None).cast("double").alias("absolute_max"),
        )

    thresholds = doc.select(F.posexplode(F.map_entries("d.subscriber_sanity_checks")).alias("position", "e")).select(
        F.lit("threshold").alias("kind"),
        F.col("e.key").alias("key"),
        F.col("position").cast("int").alias("position"),
        F.lit(None).cast("double").alias("minutes"),
        F.col("e.value.warning_threshold").alias("warning"),
        F.col("e.value.absolute_max").alias("absolute_max"),
    )
    return (
        titles.unionByName(durations("genre_durations", "genre"))
        .unionByName(durations("content_type_durations", "content_type"))
        .unionByName(thresholds)
    )
