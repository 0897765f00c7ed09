"""Readers for the input tables of a viewership workload.

Each input table is a Parquet dataset named ``{name}.parquet`` inside one
base folder. Reading through ``spark.read.parquet`` lets Catalyst push
filters and column pruning into the scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CSV_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


REJECTED = "_rejected"
NO_TEXT = "\0"  # read in place of a missing field, so that it differs from a quoted empty one


def scan_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Headered CSV; quoted fields may hold commas, quotes and line breaks.

    Without a schema every column is read as text, so measures can be parsed
    explicitly. With one, the text of a row that does not fit it is kept in the
    column ``_rejected``, which is null for all others.
    """
    reader = spark.read.options(header=True, escape='"', multiLine=True, nullValue=NO_TEXT, timestampFormat=CSV_TIMESTAMP)
    if schema is None:
        return reader.csv(path)
    text = StructType([*schema.fields, StructField(REJECTED, StringType())])
    return reader.options(mode="PERMISSIVE", columnNameOfCorruptRecord=REJECTED).schema(text).csv(path)


def split_rejected(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``scan_csv`` that fit their schema, and the text of the others.

    The parsed rows are checkpointed, so the files are parsed once for both.
    """
    rows = rows.checkpoint()
    return rows.where(F.col(REJECTED).isNull()).drop(REJECTED), rows.where(F.col(REJECTED).isNotNull()).select(REJECTED)


def newest_file(spark: SparkSession, folder: str, glob: str = "*.parquet") -> str:
    """Path of the file, or folder of part files, that matches ``glob`` in
    ``folder`` and holds the newest modification time.

    Only the listing is read (``binaryFile`` with the content column pruned);
    ties go to the greatest path. No match is an error.
    """
    suffix = glob.rsplit("*", 1)[-1]
    listing = (
        spark.read.format("binaryFile")
        .load(f"{folder.rstrip('/')}/{glob}")
        .select(F.regexp_extract("path", rf"^(.*?{re.escape(suffix)})(/.*)?$", 1).alias("path"), "modificationTime")
    )
    top = listing.orderBy(F.desc("modificationTime"), F.desc("path")).limit(1).collect()
    if not top:
        raise FileNotFoundError(f"no file matching {glob} in {folder}")
    return top[0]["path"]


def scan_latest_snapshot(spark: SparkSession, folder: str, glob: str = "*.parquet") -> DataFrame:
    """The catalogue snapshot with the newest modification time in a folder."""
    return spark.read.parquet(newest_file(spark, folder, glob))
