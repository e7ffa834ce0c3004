"""Topic records: batch replay of a topic dump and streaming subscription.

A topic record has the columns a Kafka source yields: ``key``, ``value``
(bytes), ``topic``, ``partition``, ``offset``, ``timestamp`` and
``timestampType``.  A record delivered twice is an identical row with the
same (topic, partition, offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brandlens.functions.text import decode_utf8, is_empty_bytes
from brandlens.session import use_utc

MENTION_TOPIC = "mentions"
ALERT_TOPIC = "notification"

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def once_per_record(records: DataFrame) -> DataFrame:
    """Keep one row per record.

    A redelivered record is an identical row, so copies are removed with a
    hash-based ``distinct`` over the columns a job keeps (every column the
    jobs derive is a function of the record).  Call it after projecting, so
    the shuffle moves small rows rather than whole message values.
    """
    return records.distinct()


def replay_topic(records: DataFrame, topic: str | None = MENTION_TOPIC) -> DataFrame:
    """Every record of one topic, from the oldest retained, each once.

    Returns ``partition, offset, value, timestamp`` with value bytes unchanged.
    """
    if topic is not None:
        records = records.where(F.col("topic") == topic)
    return once_per_record(records.select("topic", "partition", "offset", "value", "timestamp")).drop("topic")


def unwrap_records(records: DataFrame) -> DataFrame:
    """Message text plus record time; key and position columns are dropped.

    Every input row gives one output row (copies are kept).
    """
    return records.select(decode_utf8("value").alias("value"), F.col("timestamp"))


def drop_empty_messages(records: DataFrame) -> DataFrame:
    """Skip null and zero-length values; a value of spaces is kept."""
    return records.where(~is_empty_bytes("value"))


def read_topic(
    spark: SparkSession,
    topic: str,
    source: str,
    fmt: str = "kafka",
    starting: str = "earliest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a topic as a stream of raw records.

    With ``fmt="kafka"``, ``source`` is the bootstrap servers string and the
    stream reads ``topic`` from ``starting`` offsets.  With a file format
    (``"parquet"``), ``source`` is a folder or glob of topic dumps with the
    same columns; the stream keeps the records of ``topic`` and drops
    redelivered copies by (partition, offset), bounded by the watermark when
    the caller sets one.
    """
    use_utc(spark)
    opts = dict(options or {})
    if fmt == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source)
            .option("subscribe", topic)
            .option("startingOffsets", starting)
        )
        return reader.options(**opts).load()
    stream = spark.readStream.schema(RECORD_SCHEMA).options(**opts).format(fmt).load(source)
    return stream.where(F.col("topic") == topic)


def dump_stream_source(tables_dir: str, table: str) -> str:
    """Path pattern to stream a table of a data set folder, be it one file or a folder of part files."""
    return f"{tables_dir.rstrip('/')}/{table}.parque[t]"
