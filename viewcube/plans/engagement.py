"""Jobs over stored engagement reports: measured hours and views per title."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcube.sources import sinks, workbooks
from viewcube.sources.tables import read_table


def read_engagement_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows of all stored engagement workbooks."""
    return workbooks.engagement_rows(workbooks.read_workbooks(read_table(spark, base_dir, "engagement_workbooks")))


def _title_key(title: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(title, r"[ \t\r\n]+", " ")))


def match_titles(reported: DataFrame, titles: DataFrame) -> DataFrame:
    """``reported`` with the catalogue title of equal name and release year.

    ``status`` is matched for one such title, ambiguous for several and
    unmatched for none. Only names and years that occur in the catalogue are
    grouped, so one popular name costs one row.
    """
    known = titles.select(_title_key(F.col("title")).alias("_key"), F.col("start_year").cast("int").alias("_year"), "title_uid")
    known = known.groupBy("_key", "_year").agg(F.count_distinct("title_uid").alias("candidates"), F.min("title_uid").alias("_uid"))
    keyed = reported.withColumns({"_key": _title_key(F.col("title")), "_year": F.year("release_date")})
    candidates = F.coalesce("candidates", F.lit(0))
    return keyed.join(known, ["_key", "_year"], "left").select(
        *reported.columns,
        candidates.alias("candidates"),
        F.when(candidates == 1, "matched").when(candidates > 1, "ambiguous").otherwise("unmatched").alias("status"),
        F.when(candidates == 1, F.col("_uid")).alias("title_uid"),
    )


def engagement_truth_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reported row with its catalogue title, if there is exactly one."""
    return match_titles(read_engagement_workbooks(spark, base_dir).drop("views"), read_table(spark, base_dir, "title_master"))


def run_engagement_truth_match(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write matched rows as truth and set the others aside."""
    rows = engagement_truth_match(spark, base_dir).checkpoint()
    sinks.write_parquet(rows.where("status = 'matched'"), f"{out_dir}/truth")
    sinks.write_parquet(rows.where("status <> 'matched'"), f"{out_dir}/set_aside")
    return out_dir
