"""The viewership cube: release gate, periods, countries, regions, platforms.

The cube is kept **long**: ``(title_uid, year, period, country, platform,
views)``. Fan-out (periods x countries x platforms) only ever multiplies the
fact rows by small literal or parameter tables: periods and territories are
literal arrays exploded per row, and the platform split is a small table of
percentages per (country, genre), computed once and broadcast. Every split
truncates toward zero, so parts may sum to slightly less than the whole; the
reconciliation reports measure that loss.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewcube.functions.text import normalize_genre, normalize_platform
from viewcube.operators.lookups import normalized_shares
from viewcube.session import staged

# Statuses that mark a title as not yet released (exact, case-sensitive).
UNRELEASED_STATUSES = ["Announced", "In Production", "Planned", "Upcoming", "Post Production", "Pilot",
                       "In Development", "Pre-Production", "Filming", "Script"]

CUBE_YEARS = [2023, 2024, 2025, 2026]
# Quarter weights; they sum to 4, so they scale rather than split.
QUARTER_WEIGHTS = {"q1": 0.95, "q2": 0.98, "q3": 1.00, "q4": 1.07}

# Share of global views per territory, in percent (sums to 100).
COUNTRY_PERCENT = {
    "US": 37.0, "CA": 3.5, "GB": 6.5, "DE": 4.5, "FR": 3.5, "ES": 2.0, "IT": 2.0, "NL": 1.0, "SE": 0.7,
    "CN": 12.5, "IN": 8.0, "JP": 4.0, "KR": 1.8, "SG": 0.5, "BR": 5.0, "MX": 3.0, "AU": 2.5, "ROW": 2.0,
}

# Territories of each region.
REGIONS = {
    "na": ["US", "CA"],
    "eu": ["GB", "DE", "FR", "ES", "IT", "NL", "SE"],
    "apac": ["CN", "IN", "JP", "KR", "SG"],
    "latam": ["BR", "MX"],
    "oceania": ["AU", "ROW"],
}

VIEW_CELL = re.compile(r"^views_(q[1-4]|h[12])_(\d{4})_([a-z]+)(?:_(.+))?$")


def _date(d) -> Column:
    return F.lit(str(d)).cast("date") if isinstance(d, (_dt.date, str)) else d


def release_flags(titles: DataFrame, as_of) -> DataFrame:
    """Add the three blocking flags and ``blocked``; nulls never block."""
    as_of_year = int(str(as_of)[:4])
    return titles.withColumns({
        "by_status": F.coalesce(F.col("status").isin(*UNRELEASED_STATUSES), F.lit(False)),
        "by_premiere": F.coalesce(F.col("premiere_date") > _date(as_of), F.lit(False)),
        "by_year": F.coalesce(F.col("start_year") > F.lit(as_of_year), F.lit(False)),
    }).withColumn("blocked", F.col("by_status") | F.col("by_premiere") | F.col("by_year"))


def release_stats(flagged: DataFrame) -> DataFrame:
    """Total, released, blocked, percent blocked and per-rule counts."""
    total = F.count(F.lit(1))
    blocked = F.count_if("blocked")
    return flagged.agg(
        total.alias("total"),
        F.count_if(~F.col("blocked")).alias("released"),
        blocked.alias("blocked"),
        F.when(total > 0, F.lit(100.0) * blocked / total).otherwise(F.lit(0.0)).alias("pct_blocked"),
        F.count_if("by_status").alias("by_status"),
        F.count_if("by_premiere").alias("by_premiere"),
        F.count_if("by_year").alias("by_year"),
    )


def quarterly_views(released: DataFrame, base: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Global views per title row, year and quarter.

    views = trunc(predicted x studio weight x genre factor x quarter weight),
    where a null weight column counts as 1 and a null prediction gives null.
    """
    periods = [(y, q, w) for y in (years or CUBE_YEARS) for q, w in QUARTER_WEIGHTS.items()]
    grid = F.array(*[F.struct(F.lit(y).alias("year"), F.lit(q).alias("period"), F.lit(w).alias("w"))
                     for y, q, w in periods])
    rows = released.select("title_uid", "studio_weight", "genre_factor").join(
        base.select("title_uid", F.col("base_views").alias("predicted")), "title_uid", "inner"
    )
    rows = rows.select("title_uid", "predicted", "studio_weight", "genre_factor", F.explode(grid).alias("p"))
    value = (
        F.col("predicted") * F.coalesce("studio_weight", F.lit(1.0)) * F.coalesce("genre_factor", F.lit(1.0))
        * F.col("p.w")
    )
    return rows.select("title_uid", F.col("p.year").alias("year"), F.col("p.period").alias("period"),
                       value.try_cast("bigint").alias("views"))


def half_year_views(quarterly: DataFrame) -> DataFrame:
    """H1 = Q1 + Q2 and H2 = Q3 + Q4 per title and year, from the truncated
    quarterly views (nulls ignored, all null gives null)."""
    half = F.when(F.col("period").isin("q1", "q2"), F.lit("h1")).otherwise(F.lit("h2"))
    return quarterly.groupBy("title_uid", "year", half.alias("period")).agg(F.sum("views").alias("views"))


def global_periods(quarterly: DataFrame) -> DataFrame:
    """Global rows split into countries: quarters summed per title, year and
    period (repeated title rows add up) plus the half-year rollup."""
    q = quarterly.groupBy("title_uid", "year", "period").agg(F.sum("views").alias("views"))
    return q.unionByName(half_year_views(quarterly))


def allocate_countries(global_rows: DataFrame, percent: dict[str, float] | None = None,
                       only: list[str] | None = None) -> DataFrame:
    """One row per global row and territory: trunc(global x percent / 100).

    The weights must sum to within 0.1 of 100. ``only`` keeps the named
    territories, so callers that need a few cells do not fan out to all of
    them and filter afterwards (a filter cannot move below the explode).
    """
    pct = percent or COUNTRY_PERCENT
    if abs(sum(pct.values()) - 100.0) > 0.1:
        raise ValueError(f"country percentages sum to {sum(pct.values())}, not 100")
    chosen = [(c, p) for c, p in pct.items() if only is None or c in only]
    arr = F.array(*[F.struct(F.lit(c).alias("country"), F.lit(p / 100.0).alias("f")) for c, p in chosen])
    # Columns beyond the cube keys (such as a title attribute joined on the
    # smaller global rows) ride along to every territory row.
    extra = [c for c in global_rows.columns if c not in {"title_uid", "year", "period", "views", "country"}]
    rows = global_rows.select("title_uid", "year", "period", "views", *extra, F.explode(arr).alias("c"))
    return rows.select("title_uid", "year", "period", F.col("c.country").alias("country"),
                       (F.col("views") * F.col("c.f")).try_cast("bigint").alias("views"), *extra)


def rollup_regions(by_country: DataFrame, regions: dict[str, list[str]] | None = None) -> DataFrame:
    """Territory views summed into regions per title and period."""
    regions = regions or REGIONS
    mapping = {c: r for r, cs in regions.items() for c in cs}
    items = []
    for c, r in mapping.items():
        items += [F.lit(c), F.lit(r)]
    region = F.try_element_at(F.create_map(*items), F.col("country"))
    return (
        by_country.withColumn("region", region).filter(F.col("region").isNotNull())
        .groupBy("title_uid", "year", "period", "region").agg(F.sum("views").alias("views"))
    )


def title_genres(titles: DataFrame) -> DataFrame:
    """One normalised genre per title uid (the smallest, when a repeated uid
    carries several)."""
    return titles.groupBy("title_uid").agg(F.min(normalize_genre(F.col("primary_genre"))).alias("genre"))


def platform_split_table(country_genre: DataFrame, shares: DataFrame, affinity: DataFrame) -> DataFrame:
    """Percent of each platform per (country, genre).

    A country with no share rows uses 'ROW'. adjusted = share x affinity
    (pair, else the genre default, else 1); percent = 100 x adjusted / the
    sum over the country's platforms for the genre, when that sum is
    positive. The input is the distinct (country, genre) pairs, so this table
    is bounded by territories x genres x platforms.
    """
    s = normalized_shares(shares)
    known = s.select(F.col("country").alias("_known")).distinct()
    cg = country_genre.join(F.broadcast(known), F.col("country") == F.col("_known"), "left").select(
        "country", "genre",
        F.when(F.col("_known").isNotNull(), F.col("country")).otherwise(F.lit("ROW")).alias("_eff"),
    )
    rows = cg.join(s.select(F.col("country").alias("_eff"), "platform", "share"), "_eff", "inner")
    aff = affinity.select(normalize_genre(F.col("genre")).alias("_g"),
                          normalize_platform(F.col("platform")).alias("_p"), "affinity", "is_default")
    pair = aff.filter(~F.col("is_default")).groupBy("_g", "_p").agg(F.max("affinity").alias("_pair"))
    dflt = aff.filter(F.col("is_default")).groupBy("_g").agg(F.max("affinity").alias("_dflt"))
    rows = (
        rows.join(pair, (F.col("genre") == F.col("_g")) & (F.col("platform") == F.col("_p")), "left")
        .drop("_g", "_p")
        .join(dflt, F.col("genre") == F.col("_g"), "left")
        .withColumn("_adj", F.col("share") * F.coalesce("_pair", "_dflt", F.lit(1.0)))
    )
    total = F.sum("_adj").over(Window.partitionBy("country", "genre"))
    rows = rows.withColumn("_total", total).filter(F.col("_total") > 0)
    return rows.select("country", "genre", "platform",
                       (F.lit(100.0) * F.col("_adj") / F.col("_total")).alias("percent"))


def allocate_platforms(by_country: DataFrame, genres: DataFrame, shares: DataFrame, affinity: DataFrame) -> DataFrame:
    """Split territory views across platforms by affinity-adjusted share:
    views = trunc(country views x percent / 100).

    Rows that already carry ``genre`` (joined before the territory fan-out,
    on 18 times fewer rows) skip the join with ``genres``. The split table is
    built from the vocabularies: every country of the share document plus
    'ROW', times every genre of ``genres`` plus the missing genre. A row's
    country is looked up as itself when the document has shares for it, else
    as 'ROW'. The table is written first: from its file size Spark sees that it
    can be broadcast, so territory rows are not shuffled by country and genre.
    It holds the platforms of a country and genre in one list, so a territory row
    looks them up once.
    """
    rows = by_country if "genre" in by_country.columns else by_country.join(genres, "title_uid", "left")
    known = normalized_shares(shares).select(F.col("country").alias("_known")).distinct()
    share_countries = (
        known.unionByName(known.sparkSession.range(1).select(F.lit("ROW").alias("_known")))
        .agg(F.collect_set("_known").alias("_countries")).withColumn("_k", F.lit(1))
    )
    genre_keys = genres.select("genre").unionByName(
        genres.sparkSession.range(1).select(F.lit(None).cast("string").alias("genre"))
    ).distinct()
    # One row holds the document's countries; a constant key attaches it to
    # every genre before the explode.
    pairs = (
        genre_keys.withColumn("_k", F.lit(1)).join(F.broadcast(share_countries), "_k")
        .select(F.explode("_countries").alias("country"), "genre")
    )
    part = F.struct("platform", "percent", (F.col("percent") / F.lit(100.0)).alias("_part"))
    split = platform_split_table(pairs, shares, affinity).groupBy("country", "genre").agg(F.collect_list(part).alias("_parts"))
    split = staged(split, "platform_split").select(F.col("country").alias("_c"), F.col("genre").alias("_gk"), "_parts")
    rows = rows.join(F.broadcast(known), F.upper(F.col("country")) == F.col("_known"), "left").withColumn(
        "_eff", F.when(F.col("_known").isNotNull(), F.col("_known")).otherwise(F.lit("ROW"))
    )
    j = rows.join(split, (F.col("_eff") == F.col("_c")) & F.col("genre").eqNullSafe(F.col("_gk")), "inner")
    j = j.select("title_uid", "year", "period", "country", "views", F.inline("_parts"))
    return j.select("title_uid", "year", "period", "country", "platform", "percent",
                    (F.col("views") * F.col("_part")).try_cast("bigint").alias("views"))


def allocate_platforms_flat(by_country: DataFrame, shares: DataFrame) -> DataFrame:
    """Bulk split by raw market share: trunc(country views x share), with no
    affinity, renormalising or 'ROW' fallback."""
    s = (normalized_shares(shares).select(F.col("country").alias("_c"), "platform", "share"))
    j = by_country.join(s, F.col("country") == F.col("_c"), "inner")
    return j.select("title_uid", "year", "period", "country", "platform",
                    (F.col("views") * F.col("share")).try_cast("bigint").alias("views"))


def reconcile_countries(global_rows: DataFrame, by_country: DataFrame) -> DataFrame:
    """Per period: global total, country total and percent difference
    (passes below 1%)."""
    g = global_rows.groupBy("year", "period").agg(F.sum("views").alias("global_total"))
    c = by_country.groupBy("year", "period").agg(F.sum("views").alias("country_total"))
    j = g.join(c, ["year", "period"], "left").withColumn(
        "country_total", F.coalesce("country_total", F.lit(0).cast("bigint"))
    )
    diff = F.when(F.col("global_total") > 0,
                  F.lit(100.0) * F.abs(F.col("global_total") - F.col("country_total")) / F.col("global_total")
                  ).otherwise(F.lit(0.0))
    return j.select("year", "period", F.col("global_total").cast("bigint"), F.col("country_total").cast("bigint"),
                    diff.alias("diff_pct")).withColumn("passed", F.col("diff_pct") < 1)


def reconcile_platforms(by_country: DataFrame, by_platform: DataFrame) -> DataFrame:
    """Per period and country: country total, platform total and percent
    difference; 'pass' below 5%, 'fail' above, 'skipped' without platform
    rows."""
    keys = ["year", "period", "country"]
    c = by_country.groupBy(*keys).agg(F.sum("views").alias("country_total"))
    p = by_platform.groupBy(*keys).agg(F.sum("views").alias("platform_total"), F.count(F.lit(1)).alias("_n"))
    j = c.join(p, keys, "left")
    has = F.col("_n").isNotNull()
    diff = F.when(~has, F.lit(None).cast("double")).when(
        F.col("country_total") > 0,
        F.lit(100.0) * F.abs(F.col("country_total") - F.col("platform_total")) / F.col("country_total"),
    ).otherwise(F.lit(0.0))
    status = F.when(~has, F.lit("skipped")).when(F.col("_diff") < 5, F.lit("pass")).otherwise(F.lit("fail"))
    return j.withColumn("_diff", diff).select(
        *keys, F.col("country_total").cast("bigint"), F.col("platform_total").cast("bigint"),
        F.col("_diff").alias("diff_pct"), status.alias("status"),
    )


def parse_view_cell(name: str) -> dict | None:
    """Period, year, country and platform encoded in a ``views_*`` column."""
    m = VIEW_CELL.match(name)
    if not m:
        return None
    period, year, country, platform = m.groups()
    return {"period": period, "year": int(year), "country": country, "platform": platform}


def views_to_long(wide: DataFrame, key: str = "title_uid") -> DataFrame:
    """Every ``views_{period}_{year}_{country}[_{platform}]`` column as rows
    (nulls kept). The column list comes from the schema, so this is one
    narrow explode per row."""
    cells = [(c, parse_view_cell(c)) for c in wide.columns]
    cells = [(c, p) for c, p in cells if p is not None]
    if not cells:
        schema = (f"{key} string, period_type string, period string, year int, country string, "
                  "platform string, views double")
        return wide.sparkSession.createDataFrame([], schema)
    arr = F.array(*[
        F.struct(
            F.lit("quarter" if p["period"].startswith("q") else "half").alias("period_type"),
            F.lit(p["period"]).alias("period"),
            F.lit(p["year"]).alias("year"),
            F.lit(p["country"].upper()).alias("country"),
            F.lit(p["platform"]).cast("string").alias("platform"),
            F.col(c).cast("double").alias("views"),
        )
        for c, p in cells
    ])
    return wide.select(key, F.inline(arr))


def views_to_wide(rows: DataFrame, cells: list[str], titles: DataFrame) -> DataFrame:
    """One row per title with one column per named ``views_*`` cell.

    ``rows`` holds cube rows of territories (null ``platform``) and platforms.
    Each cell is the sum of its rows, null when none match. One pivot gathers
    all cells, so their number changes neither the scans nor the shuffles.
    """
    name = F.concat_ws("_", F.lit("views"), "period", "year", F.lower("country"), "platform")
    found = rows.select("title_uid", name.alias("_cell"), F.col("views").cast("bigint").alias("views"))
    every = titles.select("title_uid", F.lit(None).cast("string").alias("_cell"), F.lit(None).cast("bigint").alias("views"))
    kept = found.filter(F.col("_cell").isin(cells)).unionByName(every)
    return kept.groupBy("title_uid").pivot("_cell", cells).agg(F.sum("views"))


def pre_release_findings(long_rows: DataFrame, titles: DataFrame) -> DataFrame:
    """Non-null view cells dated before the title's start year (the largest
    start year among the uid's rows)."""
    starts = titles.groupBy("title_uid").agg(F.max("start_year").alias("start_year"))
    j = long_rows.filter(F.col("views").isNotNull()).join(starts, "title_uid", "inner")
    return (
        j.filter(F.col("start_year") > F.col("year"))
        .select("title_uid", "period", "year", "country", "platform", "views", "start_year")
        .distinct()
    )


def repair_pre_release(long_rows: DataFrame, titles: DataFrame) -> DataFrame:
    """The long table with pre-release view cells set to null."""
    starts = titles.groupBy("title_uid").agg(F.max("start_year").alias("_start"))
    j = long_rows.join(starts, "title_uid", "left")
    return j.withColumn(
        "views", F.when(F.coalesce(F.col("_start") > F.col("year"), F.lit(False)), F.lit(None)).otherwise(F.col("views"))
    ).drop("_start")


def zero_profile(long_rows: DataFrame) -> DataFrame:
    """Zero, null, positive and negative view cells per title (warnings only)."""
    v = F.col("views")
    return long_rows.groupBy("title_uid").agg(
        F.count_if(v == 0).alias("zeros"),
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(v > 0).alias("positives"),
        F.count_if(v < 0).alias("negatives"),
    )
