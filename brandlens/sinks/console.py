"""Printing results for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def preview(df: DataFrame, rows: int = 20, checkpoint: str | None = None) -> StreamingQuery | None:
    """Print a DataFrame untruncated: a batch is shown once, a stream batch by batch."""
    if df.isStreaming:
        writer = df.writeStream.format("console").option("truncate", False).option("numRows", rows)
        if checkpoint:
            writer = writer.option("checkpointLocation", checkpoint)
        return writer.start()
    df.show(rows, truncate=False)
    return None
