"""Season allocation: split show-level view totals into per-season rows.

A show total that has not been split yet becomes one row per season, with
geometric decay weights rate^(i-1) normalised over the show's n seasons.
Every other row passes through once. The expansion is a narrow
``explode(sequence(1, n))`` (n = 1 for pass-through rows), so no union or
shuffle is needed; the only shuffle is the season-count lookup join, whose
build side has one row per TMDB id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewcube.functions.text import plain_number, season_uid, view_count

# Territories that carry their own view measure, in column order.
MEASURE_COUNTRIES = ["us", "ca", "gb", "de", "fr", "es", "it", "nl", "se", "cn", "in", "jp", "kr", "sg",
                     "br", "mx", "au", "hk", "ie", "ru", "tr", "row"]
MEASURES = ["total_views"] + [f"views_{c}" for c in MEASURE_COUNTRIES]

OUTPUT_COLUMNS = ["title_uid", "source_uid", "title", "title_type", "season_number", "max_seasons",
                  "count_source"] + MEASURES


def season_need(title_type: Column, season_number: Column) -> Column:
    """'movie', 'needs_split', 'split' or 'other' (exact, case-sensitive)."""
    unsplit = season_number.isNull() | (season_number == "") | (season_number == "0")
    return (
        F.when(title_type == "movie", F.lit("movie"))
        .when((title_type == "tv_show") & unsplit, F.lit("needs_split"))
        .when(title_type == "tv_show", F.lit("split"))
        .otherwise(F.lit("other"))
    )


def classify_season_need(shows: DataFrame) -> DataFrame:
    return shows.select("title_uid", "title_type", "season_number",
                        season_need(F.col("title_type"), F.col("season_number")).alias("need"))


def latest_positive_counts(lookup: DataFrame, key: str, count: str, seq: str = "seq") -> DataFrame:
    """One season count per key: the latest (highest seq) positive count."""
    return (
        lookup.filter(F.col(count) > 0)
        .groupBy(F.col(key).alias("_lk_key"))
        .agg(F.max_by(F.col(count), F.col(seq)).alias("_lk_n"))
    )


def allocate_seasons(spark: SparkSession, shows: DataFrame, counts: DataFrame, rate: float = 0.80,
                     lenient: bool = False) -> DataFrame:
    """Split show totals into seasons; pass every other row through once.

    ``counts`` has columns ``(_lk_key, _lk_n)`` keyed by TMDB id (see
    ``latest_positive_counts``). The season count is the row's own
    ``max_seasons`` when above 0, else the lookup, else 1; ``count_source``
    records which. Each measure of a split row is trunc(value * weight).

    Strict mode (default) turns null, unparseable and non-positive measures
    into 0 and removes colons and apostrophes from title-based uids. Lenient
    mode keeps null measures null, splits zero and negative values too, and
    keeps the title's punctuation.
    """
    need = season_need(F.col("title_type"), F.col("season_number"))
    tmdb = plain_number(F.col("tmdb_id")).try_cast("bigint")
    base = shows.withColumn("_need", need).withColumn("_tmdb", tmdb)
    base = base.join(counts, base["_tmdb"] == counts["_lk_key"], "left")
    own = F.col("max_seasons") > 0
    split = F.col("_need") == "needs_split"
    n = F.when(own, F.col("max_seasons")).when(F.col("_lk_n").isNotNull(), F.col("_lk_n")).otherwise(F.lit(1))
    source = F.when(own, F.lit("own")).when(F.col("_lk_n").isNotNull(), F.lit("lookup")).otherwise(F.lit("default"))
    base = base.withColumn("_n", F.when(split, n).otherwise(F.lit(1)))
    base = base.withColumn("_source", F.when(split, source))
    parsed = {m: view_count(F.col(m)) if m in shows.columns else F.lit(None).cast("double") for m in MEASURES}
    base = base.withColumns({f"_p_{m}": parsed[m] for m in MEASURES})

    # The sum of all season weights of a show, added up once per show.
    powers = F.sequence(F.lit(0), F.greatest(F.col("_n"), F.lit(1)) - 1)
    total = F.aggregate(powers, F.lit(0.0), lambda s, i: s + F.pow(F.lit(rate), i))
    base = base.withColumn("_total", F.when(split, total))
    rows = base.withColumn("_season", F.explode(F.sequence(F.lit(1), F.greatest(F.col("_n"), F.lit(1)))))
    weight = F.pow(F.lit(rate), F.col("_season") - 1) / F.col("_total")

    def measure(m: str) -> Column:
        v = F.col(f"_p_{m}")
        if lenient:
            split_value = (v * weight).try_cast("bigint")
            passed = v.try_cast("bigint")
        else:
            split_value = F.when(v.isNotNull() & (v > 0), (v * weight).try_cast("bigint")).otherwise(F.lit(0))
            passed = F.coalesce(v.try_cast("bigint"), F.lit(0).cast("bigint"))
        return F.when(split, split_value).otherwise(passed).cast("bigint").alias(m)

    imdb = F.when(F.col("imdb_id") != "", F.col("imdb_id"))
    uid = F.when(split, season_uid(imdb, F.col("title"), F.col("_season"), strip_punctuation=not lenient)) \
        .otherwise(F.col("title_uid"))
    season_no = F.when(split, F.col("_season")).otherwise(plain_number(F.col("season_number")).try_cast("int"))
    max_seasons = F.when(split, F.col("_n")).otherwise(F.col("max_seasons"))
    return rows.select(
        uid.alias("title_uid"),
        F.col("title_uid").alias("source_uid"),
        "title",
        "title_type",
        season_no.cast("int").alias("season_number"),
        max_seasons.cast("int").alias("max_seasons"),
        F.col("_source").alias("count_source"),
        *[measure(m) for m in MEASURES],
    )


def reconcile_seasons(shows: DataFrame, season_rows: DataFrame) -> DataFrame:
    """Per split show and measure, the show's total against the sum of its seasons.

    Each season may lose a part of one view to truncation, so a difference of
    up to one view per season passes.
    """

    def by_measure(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
        return rows.unpivot(keys, MEASURES, "measure", value)

    parsed = {m: view_count(F.col(m)) if m in shows.columns else F.lit(0.0) for m in MEASURES}
    split = shows.where(season_need(F.col("title_type"), F.col("season_number")) == "needs_split").groupBy("title_uid")
    totals = split.agg(*[F.sum(F.when(c > 0, c).otherwise(0.0)).alias(m) for m, c in parsed.items()])
    parts = season_rows.where("count_source is not null").groupBy(F.col("source_uid").alias("title_uid"))
    sums = parts.agg(F.count("*").cast("int").alias("seasons"), *[F.sum(m).alias(m) for m in MEASURES])
    loss = F.col("show_total") - F.col("season_total")
    return (
        by_measure(totals, ["title_uid"], "show_total")
        .join(by_measure(sums, ["title_uid", "seasons"], "season_total"), ["title_uid", "measure"])
        .select("title_uid", "measure", "seasons", "show_total", "season_total", loss.alias("loss"), (F.abs(loss) <= F.col("seasons")).alias("passed"))
    )


def allocation_summary(shows: DataFrame, counts: DataFrame) -> DataFrame:
    """One-row summary of an allocation run, computed from the input rows
    and their season counts in a single aggregate (the output is never
    materialised for it)."""
    need = season_need(F.col("title_type"), F.col("season_number"))
    tmdb = plain_number(F.col("tmdb_id")).try_cast("bigint")
    base = shows.withColumn("_need", need).withColumn("_tmdb", tmdb)
    base = base.join(counts, base["_tmdb"] == counts["_lk_key"], "left")
    own = F.coalesce(F.col("max_seasons") > 0, F.lit(False))
    split = F.col("_need") == "needs_split"
    n = F.when(own, F.col("max_seasons")).when(F.col("_lk_n").isNotNull(), F.col("_lk_n")).otherwise(F.lit(1))
    seasons = F.sum(F.when(split, n.cast("bigint")))
    return base.agg(
        F.count_if(split).alias("shows_split"),
        F.coalesce(seasons, F.lit(0).cast("bigint")).alias("seasons_created"),
        (F.coalesce(seasons, F.lit(0).cast("bigint")) + F.count_if(~split)).alias("final_rows"),
        F.count_if(F.col("_need") == "split").alias("shows_with_season"),
        F.count_if(F.col("_need") == "movie").alias("movies"),
        F.count_if(F.col("_need") == "other").alias("other_rows"),
        F.count_if(split & ~own & F.col("_lk_n").isNotNull()).alias("lookup_hits"),
        F.count_if(split & ~own & F.col("_lk_n").isNull()).alias("defaulted"),
    )


def top_multi_season_titles(seasons: DataFrame, k: int = 3) -> DataFrame:
    """The k multi-season shows with the largest single-season views, with
    all their season rows and their rank. Ties go to the smaller title, then
    source uid. Only the k winning keys are collected into a tiny top-k set;
    the season rows are fetched with a broadcast join on those keys."""
    created = seasons.filter(F.col("count_source").isNotNull() & (F.col("max_seasons") > 1))
    groups = created.groupBy("source_uid").agg(
        F.max("total_views").alias("_top"), F.min("title").alias("_title")
    )
    top = groups.orderBy(F.desc_nulls_last("_top"), F.asc("_title"), F.asc("source_uid")).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.desc_nulls_last("_top"), F.asc("_title"), F.asc("source_uid"))),
    ).select("source_uid", F.col("rank").cast("int").alias("rank"))
    return created.join(F.broadcast(ranked), "source_uid", "inner").select(
        "rank", "source_uid", "title", "title_uid", "season_number", "total_views"
    )


def stamp_lineage(df: DataFrame, origin: str, version: str, run_ts) -> DataFrame:
    """Add origin, version and run time columns and ``row_hash``: the MD5 of
    the uid directly followed by total views as a decimal integer."""
    ts = F.lit(run_ts).cast("timestamp") if not isinstance(run_ts, Column) else run_ts
    key = F.concat_ws("", F.col("title_uid"), F.col("total_views").cast("bigint").cast("string"))
    return df.withColumns({
        "origin": F.lit(origin),
        "version": F.lit(version),
        "run_ts": ts,
        "row_hash": F.md5(key),
    })
