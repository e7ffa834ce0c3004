"""Rows fetched from shared spreadsheet ranges.

A fetched row has ``sheet_id, range_name, row_no, cells ARRAY<STRING>,
fetched_at``.  A range may be fetched several times; each fetch is a source
of its own, and the latest fetch is the current content of the range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE_KEY = ["sheet_id", "range_name"]
SOURCE_KEY = ["sheet_id", "range_name", "fetched_at"]


def import_sheet_mentions(rows: DataFrame) -> DataFrame:
    """Name cell 1 ``tweet`` and cell 2 ``company``; null when the row is shorter."""
    return rows.select(
        "sheet_id",
        "range_name",
        "row_no",
        "fetched_at",
        F.get(F.col("cells"), 0).alias("tweet"),
        F.get(F.col("cells"), 1).alias("company"),
        F.size("cells").alias("cell_count"),
    )


def head_per_source(rows: DataFrame, n: int = 10) -> DataFrame:
    """Keep the rows whose row_no is among the n smallest of their fetch."""
    w = Window.partitionBy(*SOURCE_KEY).orderBy("row_no")
    return rows.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") <= n).drop("_rank")


def latest_fetch(rows: DataFrame) -> DataFrame:
    """Keep only the rows of the latest fetch of each range."""
    w = Window.partitionBy(*RANGE_KEY)
    return rows.withColumn("_latest", F.max("fetched_at").over(w)).where(F.col("fetched_at") == F.col("_latest")).drop("_latest")
