"""Shared pieces of the corpus operators: inputs and stored intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandlens.session import run_dir
from brandlens.sources.tables import table_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MARKS = 1 << 27  # bits, so 16 MB at most


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared working folder and return the written table.

    This cuts the lineage: later steps read files that outlive any executor.
    The shuffle files of the write are no longer needed, so Spark may delete
    them at once, which keeps a job of several steps from piling them up.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def marks(values: DataFrame, value: Column) -> DataFrame:
    """One bit for each ``value`` (a hash), in a table that is small enough for every task however many there are."""
    bit = F.pmod(value, F.lit(MARKS))
    set_bits = values.select(F.bitmap_bucket_number(bit).alias("bucket"), F.bitmap_bit_position(bit).alias("position"))
    return stored(set_bits.groupBy("bucket").agg(F.bitmap_construct_agg("position").alias("bits")), "marks")


def split_by_marks(rows: DataFrame, value: Column, marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``value`` has its bit set in ``marked``, and all others.

    All rows with a marked value are among the first, and few without one, so
    only these need to be sent to a join.
    """
    bit = F.pmod(value, F.lit(MARKS))
    position = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring(marked["bits"], F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))
    looked_up = rows.join(F.broadcast(marked), F.bitmap_bucket_number(bit) == marked["bucket"], "left")
    first, others = (looked_up.where(x).select(*[rows[c] for c in rows.columns]) for x in (is_set, ~is_set))
    return first, others
