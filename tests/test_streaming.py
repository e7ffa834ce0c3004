"""Streams equal batch results across several micro-batches and a restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from brandlens.operators.sentiment import Lexicon
from brandlens.plans import batch
from brandlens.sources.topics import MENTION_TOPIC, read_topic
from brandlens.streaming import pipelines
from tests.helpers import rows_of_spark


@pytest.fixture(scope="module")
def feed(spark, odd):
    """The odd mention dump cut into six files in arrival order.

    Arrival follows offsets: each record's position within its topic
    partition, scaled to 0..1, interleaves the partitions, so records that
    are late by their timestamp also arrive late here.
    """
    folder = tempfile.mkdtemp(prefix="brandlens-feed-")
    records = spark.read.parquet(f"{odd}/mention_records.parquet")
    pdf = records.toPandas()
    pdf["arrival"] = pdf.groupby(["topic", "partition"])["offset"].rank(method="first", pct=True)
    pdf = pdf.sort_values("arrival").drop(columns="arrival").reset_index(drop=True)
    size = -(-len(pdf) // 6)
    parts = [pdf.iloc[i * size : (i + 1) * size] for i in range(6)]
    for i, part in enumerate(parts):
        spark.createDataFrame(part, records.schema).coalesce(1).write.parquet(f"{folder}/in/part={i}")
    return folder


def _stream(spark, folder, files, landing):
    src = f"{folder}/{landing}"
    os.makedirs(src, exist_ok=True)
    for i in files:
        for name in os.listdir(f"{folder}/in/part={i}"):
            if name.endswith(".parquet"):
                os.link(f"{folder}/in/part={i}/{name}", f"{src}/p{i}-{name}")
    return read_topic(spark, MENTION_TOPIC, src, fmt="parquet", options={"maxFilesPerTrigger": "1"})


def test_live_pipeline_restart_equals_batch(spark, odd, feed):
    root = tempfile.mkdtemp(prefix="brandlens-live-")
    lex = Lexicon.from_table(spark.read.parquet(f"{odd}/lexicon.parquet"))
    live = pipelines.LivePipeline(f"{root}/tables", lex, "9 seconds", lateness="4 days")
    live.start(_stream(spark, feed, [0, 1, 2], root.rsplit("/", 1)[-1]), f"{root}/checkpoint").awaitTermination()
    live.start(_stream(spark, feed, [3, 4, 5], root.rsplit("/", 1)[-1]), f"{root}/checkpoint").awaitTermination()
    # A restart with no new records changes nothing.
    live.start(_stream(spark, feed, [], root.rsplit("/", 1)[-1]), f"{root}/checkpoint").awaitTermination()
    live.flush(spark)
    alerts = rows_of_spark(live.alerts(spark), ["partition", "offset", "company", "alert_time"])
    expected = rows_of_spark(batch.throttle_alerts(spark, odd), ["partition", "offset", "company", "alert_time"])
    assert alerts == expected
    stored = live.labelled(spark)
    assert stored.count() == stored.select("partition", "offset").distinct().count() == batch.parse_mentions(spark, odd).where(
        "tweet is not null and company is not null"
    ).count()
    assert rows_of_spark(stored.where("alerted").select("partition", "offset")) == rows_of_spark(batch.throttle_alerts(spark, odd).select("partition", "offset"))
    quarantined = spark.read.parquet(live.path("quarantine")).select("partition", "offset").distinct().count()
    assert quarantined == batch.triage_mentions(spark, odd).where("status != 'ok'").count()


def test_hourly_counts_stream_restart(spark, odd, feed):
    root = tempfile.mkdtemp(prefix="brandlens-hourly-")
    pipelines.hourly_mention_counts(_stream(spark, feed, [0, 1, 2], root.rsplit("/", 1)[-1]), f"{root}/out", f"{root}/ck").awaitTermination()
    pipelines.hourly_mention_counts(_stream(spark, feed, [3, 4, 5], root.rsplit("/", 1)[-1]), f"{root}/out", f"{root}/ck").awaitTermination()
    got = rows_of_spark(pipelines.read_latest_counts(spark, f"{root}/out"), ["company", "window_start", "mentions"])
    expected = rows_of_spark(batch.mentioned_companies(spark, odd), ["company", "hour_start", "mentions"])
    assert got == expected


def test_subscription_restart_has_no_loss_or_repeat(spark, odd, feed):
    root = tempfile.mkdtemp(prefix="brandlens-sub-")
    pipelines.subscribe(_stream(spark, feed, [0, 1, 2], root.rsplit("/", 1)[-1]), f"{root}/out", f"{root}/ck").awaitTermination()
    pipelines.subscribe(_stream(spark, feed, [3, 4, 5], root.rsplit("/", 1)[-1]), f"{root}/out", f"{root}/ck").awaitTermination()
    got = pipelines.read_appended(spark, f"{root}/out")
    assert got.count() == got.select("partition", "offset").distinct().count() == batch.replay_mention_topic(spark, odd).count()
    assert got.where(F.col("partition") == 1000).count() == 0


def test_registered_streaming_jobs_equal_batch(spark, small):
    from brandlens.plans import streaming

    cols = ["partition", "offset", "company", "alert_time"]
    assert rows_of_spark(streaming.streaming_throttle_alerts(spark, small), cols) == rows_of_spark(batch.throttle_alerts(spark, small), cols)
    out_cols = ["partition", "offset", "company", "alert_time", "recipient", "subject", "report"]
    assert rows_of_spark(streaming.streaming_report_outbox(spark, small), out_cols) == rows_of_spark(batch.alert_report_delivery(spark, small), out_cols)
