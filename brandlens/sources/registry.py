"""The customer registry (subscribers) and registration posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REGISTRY_COLUMNS = ["id", "name", "mobile", "email"]


def read_customers(spark: SparkSession, source: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Read every column of the customer registry.

    ``fmt="jdbc"`` reads a database table (``source`` is the JDBC URL and
    ``options`` must name ``dbtable``); equality filters on ``name`` push
    down into the query.  Any file format reads a table export.
    """
    opts = dict(options or {})
    if fmt == "jdbc":
        return spark.read.format("jdbc").option("url", source).options(**opts).load().select(*REGISTRY_COLUMNS)
    return spark.read.format(fmt).options(**opts).load(source).select(*REGISTRY_COLUMNS)
