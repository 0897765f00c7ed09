"""Release gate and the period, country, region and platform cube."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcube.operators import cube
from viewcube.sources import params, sinks
from viewcube.sources.tables import read_table

AS_OF = _dt.date(2026, 1, 15)
PLATFORM_YEAR = 2025
SAMPLE_SIZE = 20
AUDIT_COLUMNS = ["title_uid", "title", "status", "premiere_date", "start_year", "title_type"]
# Cells of the wide export: country cells and one platform cell.
WIDE_CELLS = ["views_q1_2025_us", "views_q1_2025_gb", "views_h1_2025_us", "views_q2_2025_us_netflix"]


def _titles(spark, base_dir):
    return read_table(spark, base_dir, "title_master")


def _flagged(spark, base_dir, as_of=AS_OF):
    return cube.release_flags(_titles(spark, base_dir), as_of)


def release_gate(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Blocking flags of every catalogue title at ``as_of``."""
    return _flagged(spark, base_dir, as_of).select("title_uid", "status", "by_status", "by_premiere", "by_year",
                                                   "blocked")


def run_release_gate(spark: SparkSession, base_dir: str, out_dir: str, as_of=AS_OF) -> str:
    """Write released titles and quarantine the blocked ones."""
    flagged = _flagged(spark, base_dir, as_of)
    sinks.write_parquet(flagged.filter(~F.col("blocked")), f"{out_dir}/released")
    sinks.write_parquet(flagged.filter(F.col("blocked")), f"{out_dir}/quarantine")
    return out_dir


def release_stats(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Counts of released and blocked titles and of each blocking rule."""
    return cube.release_stats(_flagged(spark, base_dir, as_of))


def blocked_title_sample(spark: SparkSession, base_dir: str, as_of=AS_OF, n: int = SAMPLE_SIZE) -> DataFrame:
    """The first n blocked titles by uid, with audit columns (a top-n report)."""
    blocked = _flagged(spark, base_dir, as_of).filter(F.col("blocked"))
    return blocked.orderBy("title_uid").limit(n).select(*AUDIT_COLUMNS)


def quarterly_global_views(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Global views per released title, year and quarter."""
    released = _flagged(spark, base_dir, as_of).filter(~F.col("blocked"))
    return cube.quarterly_views(released, read_table(spark, base_dir, "seed_views"))


def half_year_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half-year global views from the truncated quarterly views."""
    return cube.half_year_views(quarterly_global_views(spark, base_dir))


def _global(spark, base_dir):
    return cube.global_periods(quarterly_global_views(spark, base_dir))


def country_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Global quarterly and half-year views split into 18 territories."""
    return cube.allocate_countries(_global(spark, base_dir))


def region_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Territory views summed into five regions."""
    return cube.rollup_regions(country_views(spark, base_dir))


def _platform_input(spark, base_dir, with_genre: bool = False, year: int | None = PLATFORM_YEAR):
    """Territory rows of one year, or of all with None. With ``with_genre`` each title's
    genre is joined to the global rows before they fan out to territories."""
    global_rows = _global(spark, base_dir)
    if year is not None:
        global_rows = global_rows.filter(F.col("year") == year)
    if with_genre:
        global_rows = global_rows.join(cube.title_genres(_titles(spark, base_dir)), "title_uid", "left")
    return cube.allocate_countries(global_rows)


def platform_views(spark: SparkSession, base_dir: str, year: int | None = PLATFORM_YEAR) -> DataFrame:
    """Territory views of one year split across platforms by adjusted share."""
    docs = read_table(spark, base_dir, "param_docs")
    return cube.allocate_platforms(
        _platform_input(spark, base_dir, with_genre=True, year=year), cube.title_genres(_titles(spark, base_dir)),
        params.load_platform_shares(docs), params.load_genre_affinity(docs),
    )


def platform_cube_all_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Territory views of every year split across platforms by adjusted share."""
    return platform_views(spark, base_dir, year=None)


def platform_views_flat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Territory views of 2025 split by raw market share."""
    docs = read_table(spark, base_dir, "param_docs")
    return cube.allocate_platforms_flat(_platform_input(spark, base_dir), params.load_platform_shares(docs))


def reconcile_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Territory views against global views, per period."""
    g = _global(spark, base_dir)
    return cube.reconcile_countries(g, cube.allocate_countries(g))


def reconcile_platforms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Platform views against territory views, per period and country."""
    return cube.reconcile_platforms(_platform_input(spark, base_dir), platform_views(spark, base_dir))


def views_wide_export(spark: SparkSession, base_dir: str, cells: list[str] | None = None) -> DataFrame:
    """Chosen cube cells as one wide row per title.

    The global rows of the needed periods fan out once to the needed
    territories, and once more to platforms if any cell names one. The rows of
    every title of the territory cube are kept, with null cells where no row
    matches.
    """
    names = cells or WIDE_CELLS
    parsed = [cube.parse_view_cell(name) for name in names]
    global_rows = _global(spark, base_dir)

    def territories(wanted, rows):
        periods = sorted({f"{p['year']}{p['period']}" for p in wanted})
        rows = rows.filter(F.concat("year", "period").isin(periods))
        return cube.allocate_countries(rows, only=sorted({p["country"].upper() for p in wanted}))

    columns = ["title_uid", "year", "period", "country", "platform", "views"]
    by_country = [p for p in parsed if not p["platform"]]
    by_platform = [p for p in parsed if p["platform"]]
    parts = []
    if by_country:
        parts.append(territories(by_country, global_rows).withColumn("platform", F.lit(None).cast("string")))
    if by_platform:
        docs = read_table(spark, base_dir, "param_docs")
        genres = cube.title_genres(_titles(spark, base_dir))
        parts.append(cube.allocate_platforms(
            territories(by_platform, global_rows.join(genres, "title_uid", "left")), genres,
            params.load_platform_shares(docs), params.load_genre_affinity(docs),
        ))
    rows = reduce(DataFrame.unionByName, [part.select(columns) for part in parts])
    return cube.views_to_wide(rows, names, global_rows.select("title_uid"))


def views_long_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalogue's wide views_* columns as long rows."""
    return cube.views_to_long(_titles(spark, base_dir))


def pre_release_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """View cells dated before the title's start year."""
    return cube.pre_release_findings(views_long_import(spark, base_dir), _titles(spark, base_dir))


def repaired_long_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """The long views table with pre-release cells nulled."""
    return cube.repair_pre_release(views_long_import(spark, base_dir), _titles(spark, base_dir))


def suspicious_zeros(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero, null, positive and negative view cells per title."""
    return cube.zero_profile(views_long_import(spark, base_dir))


def run_cube(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write the quarterly, country and platform cube partitioned by year
    and period, and the reconciliation reports as JSON."""
    sinks.write_parquet(quarterly_global_views(spark, base_dir), f"{out_dir}/global", ["year", "period"])
    sinks.write_parquet(country_views(spark, base_dir), f"{out_dir}/country", ["year", "period"])
    sinks.write_parquet(platform_cube_all_years(spark, base_dir), f"{out_dir}/platform", ["year", "period"])
    sinks.write_json_report(reconcile_countries(spark, base_dir), f"{out_dir}/reconcile_countries")
    sinks.write_json_report(reconcile_platforms(spark, base_dir), f"{out_dir}/reconcile_platforms")
    return out_dir
