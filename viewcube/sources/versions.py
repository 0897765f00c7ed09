"""Tables that are replaced as a whole, without a moment in which none is readable.

A table is a folder. Every write makes a new data folder below it, and only when
that is complete does one row in ``versions`` name it as current. A job that stops
before that leaves the old version in place. Old data folders stay until their
owner removes them. One job at a time may write a table.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSIONS = "version long, folder string"


def _current(spark: SparkSession, table: str) -> tuple[int, str] | None:
    try:
        top = spark.read.schema(VERSIONS).parquet(f"{table}/versions").orderBy(F.desc("version")).head()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return (top["version"], top["folder"]) if top else None


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The current version of ``table``, or None if nothing was ever written."""
    current = _current(spark, table)
    return spark.read.parquet(f"{table}/{current[1]}") if current else None


def replace_table(df: DataFrame, table: str) -> str:
    """Write ``df`` as the new version of ``table``, which ``df`` may read."""
    spark = df.sparkSession
    current = _current(spark, table)
    folder = f"data-{uuid.uuid4().hex}"
    df.write.parquet(f"{table}/{folder}")
    number = current[0] + 1 if current else 1
    spark.range(1).select(F.lit(number).cast("long").alias("version"), F.lit(folder).alias("folder")).coalesce(1).write.mode("append").parquet(f"{table}/versions")
    return table
