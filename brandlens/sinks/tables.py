"""Batch-owned table writes with dynamic partition overwrite."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandlens.session import run_dir

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: str, partition_by: tuple[str, ...] = (), fmt: str = "parquet") -> None:
    """Write ``df`` as the rows of batch ``batch_id`` of the table at ``path``.

    The table is partitioned by ``partition_by`` and then by ``batch_id``;
    only the partitions this batch writes are replaced, so writing the same
    batch again leaves the table unchanged and other batches untouched.

    A rebalance on the partition columns gathers each table partition into
    few tasks, so every partition gets a few files of the advisory size
    instead of one small file per task; adaptive execution still splits a
    partition that is too large for one file.
    """
    out = df.withColumn(BATCH_COLUMN, F.lit(str(batch_id))).hint("rebalance", *partition_by)
    (
        out.write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH_COLUMN)
        .save(path)
    )


def _files_of_batch(spark: SparkSession, path: str, batch_id: str, partition_by: tuple[str, ...], fmt: str) -> dict[tuple, str]:
    """One data file of each table partition that the batch fills; no rows are read."""
    written = read_if_written(spark, path, fmt)
    if written is None:
        return {}
    own = written.where(F.col(BATCH_COLUMN).cast("string") == str(batch_id))
    found = own.groupBy(*partition_by).agg(F.min("_metadata.file_path").alias("file")).where("file IS NOT NULL")
    return {tuple(row)[:-1]: row["file"] for row in found.collect()}


def replace_batch(df: DataFrame, path: str, batch_id: str, partition_by: tuple[str, ...] = (), fmt: str = "parquet") -> None:
    """Write ``df`` as all rows of batch ``batch_id``, also where it had more before.

    For jobs whose input may have changed since the batch was last written.
    The data files tell which table partitions the batch owns.  One whose file
    is still there after the write got no new rows, so an empty file replaces
    it.  A micro-batch always brings the rows it brought before, and
    ``write_batch`` is enough for it.
    """
    spark = df.sparkSession
    before = _files_of_batch(spark, path, batch_id, partition_by, fmt)
    write_batch(df, path, batch_id, partition_by, fmt)
    if not before:
        return
    after = _files_of_batch(spark, path, batch_id, partition_by, fmt)
    nothing = spark.createDataFrame([], df.schema).drop(*partition_by)
    for partition, file in before.items():
        if after.get(partition) == file:
            nothing.write.format(fmt).mode("overwrite").save(unquote(file).rsplit("/", 1)[0])


def materialised(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared working folder and read back.

    Every later use sees the same rows in the same place, also after executors
    were lost, which row numbers and partition ids alone don't promise.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_written(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or None while nothing has been written there.

    Any other error is raised: taking a storage fault for an empty table would
    store or alert the same rows again.
    """
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_batch(like: DataFrame, path: str, batch_id: str, fmt: str = "parquet") -> DataFrame:
    """The rows that batch ``batch_id`` wrote to ``path``, with the columns of ``like``; none if it had none."""
    spark = like.sparkSession
    written = read_if_written(spark, path, fmt)
    if written is None:
        return spark.createDataFrame([], like.schema)
    return written.where(F.col(BATCH_COLUMN).cast("string") == str(batch_id)).select(*like.columns)
