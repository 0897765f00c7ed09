"""Writers for job outputs: Parquet tables, CSV copies and JSON reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from viewcube.sources.tables import CSV_TIMESTAMP


def cluster_for_write(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Gather rows of the same output partition into few tasks before a
    partitioned write.

    Without this every task writes one file into every partition value it
    holds (tasks x values small files). The ``rebalance`` hint lets adaptive
    execution size the write tasks: small partition values are coalesced into
    one file, and a value holding a large share of the rows is split over
    several tasks instead of landing in one.
    """
    return df.hint("rebalance", *partition_by)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  dynamic: bool = False) -> str:
    """Overwrite ``path`` with ``df`` as Snappy Parquet, optionally
    partitioned so that readers can prune by those columns. With ``dynamic``
    only the partition values present in ``df`` are replaced."""
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = cluster_for_write(df, partition_by).write.mode("overwrite").option("compression", "snappy")
        writer = writer.partitionBy(*partition_by)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Overwrite ``path`` with a headered CSV copy of ``df``.

    Quotes inside a field are doubled and white space is kept, so ``scan_csv``
    reads back what was written. A file holds a bounded number of rows, as fields
    with line breaks keep readers from splitting it.
    """
    options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.mode("overwrite").options(**options, timestampFormat=CSV_TIMESTAMP, maxRecordsPerFile=1_000_000).csv(path)
    return path


def write_json_report(summary: DataFrame, path: str, rows: DataFrame | None = None) -> str:
    """Write a one-row summary as JSON under ``path/summary`` and, when
    given, the detail rows as JSON Lines beside it under ``path/rows``.

    Rows are written by the executors in parallel instead of being nested
    into a single document on the driver.
    """
    summary.coalesce(1).write.mode("overwrite").json(f"{path}/summary")
    if rows is not None:
        rows.write.mode("overwrite").json(f"{path}/rows")
    return path
