"""Joins of fact rows to the small parameter tables.

Parameter tables (genre decay, shares, affinity, availability) have one row
per genre, country or platform, so their size is bounded by those
vocabularies, never by the fact data. Whether a join broadcasts them is left
to Spark, which knows their sizes when the query runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewcube.functions.text import normalize_genre, normalize_platform


def lookup_genre_decay(df: DataFrame, decay: DataFrame, genre_col: str = "genre") -> DataFrame:
    """Attach ``rate`` and ``floor`` for the normalised genre, else the
    'default' row."""
    d = (decay.select(F.col("genre").alias("_g"), "weekly_rate", "floor"))
    default = (
        decay.filter(F.col("genre") == "default").select(
            F.lit("default").alias("_dk"), F.col("weekly_rate").alias("_dr"), F.col("floor").alias("_df")
        )
    )
    out = (
        df.join(d, normalize_genre(F.col(genre_col)) == F.col("_g"), "left")
        .withColumn("_gk", F.lit("default"))
        .join(default, F.col("_gk") == F.col("_dk"), "left")
    )
    return out.select(
        *df.columns,
        F.coalesce("weekly_rate", "_dr").alias("rate"),
        F.coalesce("floor", "_df").alias("floor"),
    )


def availability_flag(df: DataFrame, availability: DataFrame, country: Column, platform_key: Column) -> DataFrame:
    """Add ``available``: true when the country's list names the platform (any
    case) or when the country has no list; an empty list means false."""
    avail = (
        availability.select(
            F.col("country").alias("_av_country"),
            F.transform("platforms", lambda p: F.lower(p)).alias("_av_platforms"),
        )
    )
    out = df.withColumn("_av_key", F.upper(country)).join(avail, F.col("_av_key") == F.col("_av_country"), "left")
    flag = F.when(F.col("_av_platforms").isNull(), F.lit(True)).otherwise(
        F.coalesce(F.array_contains("_av_platforms", F.lower(platform_key)), F.lit(False))
    )
    return out.withColumn("available", flag).drop("_av_key", "_av_country", "_av_platforms")


def affinity_value(df: DataFrame, affinity: DataFrame, genre_key: Column, platform_key: Column,
                   use_default: bool) -> DataFrame:
    """Add ``affinity``: the genre and platform pair, else (optionally) the
    genre's default, else 1.0. Keys are compared after normalising both
    sides; if normalised keys repeat, the largest value wins."""
    pairs = (
        affinity.filter(~F.col("is_default"))
        .groupBy(normalize_genre(F.col("genre")).alias("_af_g"), normalize_platform(F.col("platform")).alias("_af_p"))
        .agg(F.max("affinity").alias("_af_pair"))
    )
    out = df.withColumn("_af_gk", genre_key).withColumn("_af_pk", platform_key).join(
        pairs, (F.col("_af_gk") == F.col("_af_g")) & (F.col("_af_pk") == F.col("_af_p")), "left"
    )
    value = F.col("_af_pair")
    if use_default:
        defaults = (
            affinity.filter(F.col("is_default"))
            .groupBy(normalize_genre(F.col("genre")).alias("_afd_g"))
            .agg(F.max("affinity").alias("_af_def"))
        )
        out = out.join(defaults, F.col("_af_gk") == F.col("_afd_g"), "left")
        value = F.coalesce(value, F.col("_af_def"))
    out = out.withColumn("affinity", F.coalesce(value, F.lit(1.0)))
    return out.drop(*[c for c in out.columns if c.startswith("_af")])


def normalized_shares(shares: DataFrame) -> DataFrame:
    """Shares keyed by upper-case country and normalised platform; when keys
    repeat in one country the largest share wins."""
    return shares.groupBy(
        F.upper("country").alias("country"), normalize_platform(F.col("platform")).alias("platform")
    ).agg(F.max("share").alias("share"))


def platform_share(df: DataFrame, shares: DataFrame, country: Column, platform: Column,
                   fallback: float = 0.10) -> DataFrame:
    """Add ``share`` of the row's platform in the row's country.

    A country absent from the shares uses the rows of 'ROW'. A platform
    missing in a known country gets ``fallback``, as does a null platform or
    a country for which neither it nor 'ROW' has rows.
    """
    s = normalized_shares(shares)
    countries = (s.select(F.col("country").alias("_ps_known")).distinct())
    pairs = (s.select(
        F.col("country").alias("_ps_c"), F.col("platform").alias("_ps_p"), F.col("share").alias("_ps_share")
    ))
    out = (
        df.withColumn("_ps_cc", F.upper(country))
        .join(countries, F.col("_ps_cc") == F.col("_ps_known"), "left")
        .withColumn("_ps_eff", F.when(F.col("_ps_known").isNotNull(), F.col("_ps_cc")).otherwise(F.lit("ROW")))
        .withColumn("_ps_pk", normalize_platform(platform))
        .join(pairs, (F.col("_ps_eff") == F.col("_ps_c")) & (F.col("_ps_pk") == F.col("_ps_p")), "left")
        .withColumn("share", F.coalesce(F.col("_ps_share"), F.lit(float(fallback))))
    )
    return out.drop(*[c for c in out.columns if c.startswith("_ps_")])
