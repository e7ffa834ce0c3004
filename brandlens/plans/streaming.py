"""Streaming jobs over a folder of topic dumps, run to the end of the available input.

Each job streams a dump table as a file source (a Kafka subscription in
production), runs until the available records are processed, and returns
the table the stream wrote.  Checkpoint and outputs lie in a folder under the
session's working folder that belongs to the job and the tables, so the next
run goes on where the last one ended and reads only new files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandlens.plans.batch import _delivery
from brandlens.operators.reports import stored_in_range
from brandlens.plans.common import COOLDOWN, REPORT_MINUTES, lexicon, output_path
from brandlens.session import use_utc
from brandlens.sources.tables import read_table
from brandlens.sources.topics import ALERT_TOPIC, MENTION_TOPIC, RECORD_SCHEMA, dump_stream_source, read_topic
from brandlens.streaming import pipelines


def _root(spark: SparkSession, tables_dir: str, job: str) -> str:
    return output_path(spark, tables_dir, f"streams/{job}")


def _records(spark: SparkSession, tables_dir: str, table: str, topic: str | None) -> DataFrame:
    use_utc(spark)
    source = dump_stream_source(tables_dir, table)
    if topic is None:
        return spark.readStream.schema(RECORD_SCHEMA).parquet(source)
    return read_topic(spark, topic, source, fmt="parquet")


def subscribe_mention_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records of the mention topic, each once, as a checkpointed stream."""
    root = _root(spark, tables_dir, "subscribe_mention_topic")
    pipelines.subscribe(_records(spark, tables_dir, "mention_records", MENTION_TOPIC), f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return pipelines.read_appended(spark, f"{root}/out")


def label_mention_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every mention record decoded and labelled, appended once by a stateless stream."""
    root = _root(spark, tables_dir, "label_mention_stream")
    records = _records(spark, tables_dir, "mention_records", MENTION_TOPIC)
    pipelines.label_stream(records, lexicon(spark, tables_dir), f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return pipelines.read_appended(spark, f"{root}/out")


def streaming_hourly_mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mention counts per company kept by a watermarked streaming aggregation."""
    root = _root(spark, tables_dir, "streaming_hourly_mention_counts")
    records = _records(spark, tables_dir, "mention_records", MENTION_TOPIC)
    pipelines.hourly_mention_counts(records, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return pipelines.read_latest_counts(spark, f"{root}/out")


def _live(spark: SparkSession, tables_dir: str, job: str, labelled: bool, prompt: bool = False) -> pipelines.LivePipeline:
    root = _root(spark, tables_dir, job)
    live = pipelines.LivePipeline(f"{root}/tables", lexicon(spark, tables_dir) if labelled else None, COOLDOWN, prompt=prompt)
    records = _records(spark, tables_dir, "mention_records", MENTION_TOPIC)
    live.start(records, f"{root}/checkpoint").awaitTermination()
    live.flush(spark)
    return live


def streaming_throttle_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cooldown alerts decided on the stream in event-time order, one per alerting mention."""
    live = _live(spark, tables_dir, "streaming_throttle_alerts", labelled=False)
    return live.alerts(spark).select("partition", "offset", "company", "alert_time")


def prompt_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every mention with the decision made on its arrival: alerts go out with their micro-batch."""
    live = _live(spark, tables_dir, "prompt_alerts", labelled=False, prompt=True)
    return live.labelled(spark).select("partition", "offset", "event_time", "company", "alerted")


def report_from_store(spark: SparkSession, tables_dir: str, live: pipelines.LivePipeline, alerts: DataFrame) -> DataFrame:
    """Addressed reports for ``alerts`` from the mentions that ``live`` stored, reading only the dates in range."""
    first, last = alerts.agg(F.min("alert_time"), F.max("alert_time")).collect()[0]
    stored = live.stored(spark).select("company", "sentiment", "event_time", "event_date")
    if first is not None:
        stored = stored.where(F.col("event_date").between((first - dt.timedelta(minutes=REPORT_MINUTES)).date(), last.date()))
    return _delivery(spark, tables_dir, alerts, stored)


def live_alert_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From mention to report: the live pipeline publishes alerts, and the notifier answers each from the live store."""
    live = _live(spark, tables_dir, "live_alert_reports", labelled=True)
    outbox = pipelines.OutboxPipeline(live.path("notifier"), lambda alerts: report_from_store(spark, tables_dir, live, alerts))
    published = read_topic(spark, ALERT_TOPIC, live.path(f"topics/{ALERT_TOPIC}"), fmt="parquet")
    outbox.start(published, live.path("notifier-checkpoint")).awaitTermination()
    return outbox.outbox(spark).select("company", "alert_time", "recipient", "subject", "report")


def live_mention_labelling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live pipeline: label, store, quarantine and alert; every stored mention with its alert flag."""
    live = _live(spark, tables_dir, "live_mention_labelling", labelled=True)
    return live.labelled(spark).select("partition", "offset", "event_time", "company", "tweet", "sentiment", "alerted")


def streaming_report_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alert arriving on the alert topic turned into one addressed report message."""
    root = _root(spark, tables_dir, "streaming_report_outbox")

    def deliver(alerts: DataFrame) -> DataFrame:
        """Reports counted over the time range of these alerts, not over the whole store."""
        first, last = alerts.agg(F.min("alert_time"), F.max("alert_time")).collect()[0]
        if first is None:
            return _delivery(spark, tables_dir, alerts)
        minutes = REPORT_MINUTES + (last - first) // dt.timedelta(minutes=1) + 1
        cells = read_table(spark, tables_dir, "store_cells")
        return _delivery(spark, tables_dir, alerts, stored_in_range(cells, last + dt.timedelta(microseconds=1), minutes))

    outbox = pipelines.OutboxPipeline(f"{root}/tables", deliver)
    records = _records(spark, tables_dir, "alert_records", None)
    outbox.start(records, f"{root}/checkpoint").awaitTermination()
    return outbox.outbox(spark).select("partition", "offset", "company", "alert_time", "recipient", "subject", "report")


__all__ = [
    "subscribe_mention_topic",
    "label_mention_stream",
    "streaming_hourly_mention_counts",
    "streaming_throttle_alerts",
    "prompt_alerts",
    "live_alert_reports",
    "live_mention_labelling",
    "streaming_report_outbox",
]

