"""Publishing messages to a topic.

With ``fmt="kafka"`` the rows go to a Kafka topic (``target`` is the
bootstrap servers string); the connector must be on the classpath.  With a
file format, ``target`` is a folder that holds the topic as records with the
same columns a topic dump has, written per batch so a retried batch replaces
its own messages.  Kafka delivery is at least once.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandlens.sinks.tables import write_batch


def publish(messages: DataFrame, topic: str, target: str, batch_id: str, fmt: str = "parquet", value: str = "message", time: str | None = None) -> None:
    """Send each row's ``value`` column (bytes) as one keyless message.

    In a file topic every record gets a position of its own: a partition, and
    an offset that starts at a number taken from the batch.  ``time`` names
    the column with the record time, by default the time of writing.
    """
    records = messages.select(
        F.lit(None).cast("binary").alias("key"),
        F.col(value).alias("value"),
        F.lit(topic).alias("topic"),
        (F.col(time) if time else F.current_timestamp()).alias("timestamp"),
    )
    if fmt == "kafka":
        records.write.format("kafka").option("kafka.bootstrap.servers", target).option("topic", topic).save()
        return
    first = (int(batch_id) if batch_id.isdigit() else zlib.crc32(batch_id.encode())) % (1 << 31) << 31
    number = F.monotonically_increasing_id()
    placed = records.withColumn("partition", F.shiftright(number, 33).cast("int")).withColumn("offset", number.bitwiseAND(F.lit((1 << 31) - 1)) + F.lit(first))
    write_batch(placed.withColumn("timestampType", F.lit(0)), f"{target.rstrip('/')}/{topic}", batch_id, fmt=fmt)
