"""Reading the input tables of a data set folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandlens.session import use_utc

def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data set folder; filters and column choices push into the scan."""
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))
