"""Streaming pipelines over topic records.

Subscription and labelling append every record once: each micro-batch owns its
rows and leaves out records that an earlier one wrote.  Hourly counts keep Spark's own
windowed state, bounded by an event-time watermark.

The live pipeline (store, quarantine, cooldown alerts) keeps its state in
tables instead of one state row per company, so a company that carries a
large share of the feed never becomes one huge state entry.  Each micro-batch
stores its mentions, advances a *horizon* (the latest event time seen so far
minus the allowed lateness) and runs the batch cooldown operator over the
mentions that became final, between the previous horizon and the new one,
seeded with each company's last alert.  Mentions are therefore decided in
event-time order, late ones included, and the alerts equal those of a batch
run over the same records.  Every write belongs to its batch id and replaces
an earlier attempt of that batch, so restarts neither lose nor repeat rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brandlens.functions.messages import json_message
from brandlens.functions.timefmt import utc_day
from brandlens.operators import cooldown as cooldown_ops
from brandlens.operators import decode
from brandlens.operators.sentiment import Lexicon, sentiment_labels
from brandlens.sinks.tables import BATCH_COLUMN, read_batch, read_if_written, write_batch
from brandlens.sinks.topics import publish
from brandlens.sources.topics import ALERT_TOPIC

DEFAULT_LATENESS = "4 days"  # three days of lateness plus a day of headroom
COMPACT_EVERY = 100  # batches after which the changed states are joined into one whole state


def _start(df: DataFrame, checkpoint: str, available_now: bool, **sink) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    if "foreach_batch" in sink:
        writer = writer.foreachBatch(sink["foreach_batch"]).outputMode(sink.get("mode", "append"))
    else:
        writer = writer.format(sink.get("fmt", "parquet")).option("path", sink["path"]).outputMode("append")
    return writer.start()


def stored_earlier(stored: DataFrame, batch: DataFrame, batch_id: int) -> DataFrame:
    """Keys of the records in ``batch`` that an earlier batch already stored.

    A redelivered record repeats its (topic partition, offset), so only rows
    within the offset range that the batch covers of each topic partition can
    match.  The ranges push into the Parquet scan and skip row groups by their
    statistics, so the read follows the batch, not the history.
    """
    ranges = batch.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect()
    in_ranges = F.lit(False)
    for r in ranges:
        in_ranges = in_ranges | ((F.col("partition") == r.partition) & F.col("offset").between(r.lo, r.hi))
    return stored.where((F.col(BATCH_COLUMN) < batch_id) & in_ranges).select("partition", "offset")


def _append_once(records: DataFrame, out: str, checkpoint: str, available_now: bool, shape: Callable[[DataFrame], DataFrame]) -> StreamingQuery:
    """Append ``shape`` of every record to ``out``, each once and however late it comes."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["partition", "offset"])
        written = read_if_written(batch.sparkSession, out)
        if written is not None:
            fresh = fresh.join(stored_earlier(written, batch, batch_id), ["partition", "offset"], "left_anti")
        write_batch(shape(fresh), out, str(batch_id))

    return _start(records, checkpoint, available_now, foreach_batch=sink)


def read_appended(spark: SparkSession, out: str) -> DataFrame:
    """The rows that ``subscribe`` or ``label_stream`` appended to ``out``."""
    return spark.read.parquet(out).drop(BATCH_COLUMN)


def subscribe(records: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Raw records of the subscribed topic, each once, appended to a file table."""
    return _append_once(records, out, checkpoint, available_now, lambda rows: rows.select("key", "value", "partition", "offset", "timestamp"))


def label_stream(records: DataFrame, lexicon: Lexicon, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Unwrap, decode and label every record, appended once.

    Records that are not valid mentions keep null fields; a null tweet gets
    a null label.
    """

    def labelled(rows: DataFrame) -> DataFrame:
        found = sentiment_labels(decode.decode_mentions(rows), "tweet", lexicon)
        found = found.withColumn("sentiment", F.when(F.col("tweet").isNotNull(), F.col("sentiment")))
        return found.select("partition", "offset", "event_time", "tweet", "company", "sentiment")

    return _append_once(records, out, checkpoint, available_now, labelled)


def hourly_mention_counts(records: DataFrame, out: str, checkpoint: str, available_now: bool = True, lateness: str = DEFAULT_LATENESS) -> StreamingQuery:
    """Event-time hourly mention counts per company, late records included.

    Update mode: each batch writes the counts it changed, as rows of its own
    batch id; ``read_latest_counts`` keeps each window's newest count.
    """
    valid = decode.decode_mentions(records).where(decode.is_valid_mention())
    deduped = valid.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["partition", "offset"])
    counts = deduped.groupBy("company", F.window("event_time", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("mentions"))
    rows = counts.select("company", F.col("w.start").alias("window_start"), "mentions")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, str(batch_id))

    return _start(rows, checkpoint, available_now, foreach_batch=sink, mode="update")


def read_latest_counts(spark: SparkSession, out: str) -> DataFrame:
    rows = spark.read.parquet(out)
    return rows.groupBy("company", "window_start").agg(F.max_by("mentions", F.col(BATCH_COLUMN).cast("long")).alias("mentions"))


@dataclass
class LivePipeline:
    """Store, quarantine and cooldown alerts for the mention topic.

    Tables under ``root``: ``store`` (partitioned by event date), ``quarantine``,
    ``progress`` (horizon per batch), ``alerts``, ``state`` (last alert and
    alert count of the companies that alerted in a batch, and now and then of
    all) and ``topics`` (published alert messages).

    With ``prompt``, mentions are decided within the micro-batch that brings
    them and not once their time range is final.  A mention, late or not, then
    alerts unless its company has an alert less than the cooldown before or
    after it, so alerts depend on the order of arrival.
    """

    root: str
    lexicon: Lexicon | None = None
    cooldown: str = cooldown_ops.DEFAULT_COOLDOWN
    lateness: str = DEFAULT_LATENESS
    chunk_width: str | None = None
    topic_format: str = "parquet"
    topic_target: str | None = None
    prompt: bool = False

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def start(self, records: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Run the pipeline on a stream of raw records."""
        return _start(records, checkpoint, available_now, foreach_batch=self.process)

    # -- one micro-batch -----------------------------------------------------

    def _read(self, spark: SparkSession, name: str) -> DataFrame | None:
        return read_if_written(spark, self.path(name))

    def process(self, records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        tag = str(batch_id)
        # One JSON parse per record feeds both the quarantine and the store.
        triaged = decode.triage_decoded(records).persist()
        quarantine = triaged.where(F.col("status") != "ok").select(
            "topic", "partition", "offset", F.col("event_time").alias("timestamp"), "status", "raw"
        ).distinct()
        write_batch(quarantine, self.path("quarantine"), tag)

        decoded = triaged.where(F.col("status") == "ok").select("partition", "offset", "event_time", "tweet", "company").distinct()
        if self.lexicon is not None:
            decoded = sentiment_labels(decoded, "tweet", self.lexicon)
        labelled = decoded.withColumn("event_date", utc_day(F.col("event_time"))).persist()
        rows = labelled
        stored = self._read(spark, "store")
        if stored is not None:
            # A redelivered record keeps its time, so the dates of the batch prune the store's partitions.
            dates = [r.event_date for r in labelled.select("event_date").distinct().collect()]
            earlier = stored_earlier(stored.where(F.col("event_date").isin(dates)), labelled, batch_id)
            rows = rows.join(earlier, ["partition", "offset"], "left_anti")
        write_batch(rows, self.path("store"), tag, partition_by=("event_date",))
        if self.prompt:
            labelled.unpersist()
            triaged.unpersist()
            stored = self._read(spark, "store")
            if stored is not None:
                self.decide(stored.where(F.col(BATCH_COLUMN) == batch_id), batch_id)
            return
        if before_horizon := self._horizon_before(spark, batch_id):
            # Mentions older than an already final range are stored but cannot
            # be placed in a decided alert chain; they are set aside as late.
            late = triaged.join(rows.where(F.col("event_time") < F.lit(before_horizon)).select("partition", "offset"), ["partition", "offset"], "left_semi")
            late = late.select("topic", "partition", "offset", F.col("event_time").alias("timestamp"), F.lit("late").alias("status"), "raw")
            write_batch(late, self.path("late"), tag)

        latest = rows.agg(F.max("event_time").alias("m")).collect()[0]["m"]
        progress = self._read(spark, "progress")
        before = None
        seen = latest
        if progress is not None:
            prior = progress.where(F.col(BATCH_COLUMN) < batch_id).agg(F.max("max_time").alias("m"), F.max("horizon").alias("h")).collect()[0]
            before = prior["h"]
            if prior["m"] is not None:
                seen = prior["m"] if seen is None else max(seen, prior["m"])
        horizon = None if seen is None else seen - _delta(self.lateness)
        if before is not None and horizon is not None:
            horizon = max(horizon, before)
        write_batch(spark.createDataFrame([(seen, horizon)], "max_time timestamp, horizon timestamp"), self.path("progress"), tag)
        labelled.unpersist()
        triaged.unpersist()
        if horizon is not None and (before is None or horizon > before):
            self.finalize(spark, before, horizon, batch_id)

    def _horizon_before(self, spark: SparkSession, batch_id: int):
        progress = self._read(spark, "progress")
        if progress is None:
            return None
        return progress.where(F.col(BATCH_COLUMN) < batch_id).agg(F.max("horizon")).collect()[0][0]

    def flush(self, spark: SparkSession) -> None:
        """Decide every stored mention still pending (none with ``prompt``); call only when the input has ended."""
        progress = self._read(spark, "progress")
        if progress is None:
            return
        last, seen, horizon = progress.agg(F.max(BATCH_COLUMN), F.max("max_time"), F.max("horizon")).collect()[0]
        if seen is None or horizon > seen:
            return
        # The last batch keeps the alerts that are final and gets those of the pending mentions too.
        alerts = self._read(spark, "alerts")
        final = None if alerts is None else alerts.where((F.col(BATCH_COLUMN) == last) & (F.col("alert_time") < F.lit(horizon))).drop(BATCH_COLUMN)
        self.finalize(spark, horizon, None, last, final)
        ended = spark.createDataFrame([(seen, seen + dt.timedelta(microseconds=1))], "max_time timestamp, horizon timestamp")
        write_batch(ended, self.path("progress"), str(last))

    def finalize(self, spark: SparkSession, lo, hi, batch_id: int, final: DataFrame | None = None) -> None:
        stored = self._read(spark, "store")
        if stored is None:
            return
        mentions = stored
        if lo is not None:
            mentions = mentions.where((F.col("event_date") >= F.to_date(F.lit(lo))) & (F.col("event_time") >= F.lit(lo)))
        if hi is not None:
            mentions = mentions.where((F.col("event_date") <= F.to_date(F.lit(hi))) & (F.col("event_time") < F.lit(hi)))
        self.decide(mentions, batch_id, final)

    def decide(self, mentions: DataFrame, batch_id: int, final: DataFrame | None = None) -> None:
        """Alert on ``mentions`` after each company's last alert, publish the alerts and keep the new state.

        ``final`` holds alerts that the batch has raised already; they stay its own.
        """
        mentions = mentions.select("partition", "offset", "company", "event_time").distinct()
        previous = self._state_before(mentions.sparkSession, batch_id)
        last_alerts = previous
        if final is not None:
            last_alerts = _state_of(final) if previous is None else _total(previous.unionByName(_state_of(final)))
        seeded = mentions
        if self.prompt:
            seeded = self._clear_of_alerts(mentions, batch_id)
        elif last_alerts is not None:
            seeds = last_alerts.join(mentions.select("company").distinct(), "company", "left_semi").select(
                F.lit(-1).cast("int").alias("partition"), F.lit(-1).cast("long").alias("offset"), "company", F.col("last_alert_time").alias("event_time")
            )
            seeded = mentions.unionByName(seeds)
        alerts = cooldown_ops.throttle_alerts(seeded, self.cooldown, self.chunk_width).where(F.col("partition") >= 0)
        alerts = alerts.withColumn("message", json_message("company"))
        if final is not None:
            alerts = alerts.unionByName(final)
        tag = str(batch_id)
        write_batch(alerts, self.path("alerts"), tag)
        written = read_batch(alerts, self.path("alerts"), tag)
        publish(written, ALERT_TOPIC, self.topic_target or self.path("topics"), tag, fmt=self.topic_format, time="alert_time")
        fresh = _state_of(written)
        is_whole = batch_id % COMPACT_EVERY == 0
        if is_whole and previous is not None:
            fresh = _total(previous.unionByName(fresh))
        write_batch(fresh.withColumn("is_whole", F.lit(is_whole)), self.path("state"), tag)

    def _state_before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """Last alert and alert count of every company before this batch: the latest whole state and all changes since."""
        state = self._read(spark, "state")
        if state is None:
            return None
        earlier = state.where(F.col(BATCH_COLUMN) < batch_id)
        whole = earlier.where("is_whole").agg(F.max(BATCH_COLUMN)).collect()[0][0]
        return _total(earlier if whole is None else earlier.where(F.col(BATCH_COLUMN) >= whole))

    def _clear_of_alerts(self, mentions: DataFrame, batch_id: int) -> DataFrame:
        """The mentions at least the cooldown away from every alert that earlier batches raised.

        Alerts are read for the time range of ``mentions`` only, and joined on
        time buckets as wide as the cooldown.
        """
        alerts = self._read(mentions.sparkSession, "alerts")
        first, last = mentions.agg(F.min("event_time"), F.max("event_time")).collect()[0]
        if alerts is None or first is None:
            return mentions
        width = max(cooldown_ops.interval_micros(self.cooldown), 1)
        near = alerts.where((F.col(BATCH_COLUMN) < batch_id) & F.col("alert_time").between(first - _delta(self.cooldown), last + _delta(self.cooldown)))

        def bucket(time: str) -> Column:
            return F.floor(F.unix_micros(F.col(time)) / width)

        near = near.select(F.col("company").alias("_company"), "alert_time", F.explode(F.sequence(bucket("alert_time") - 1, bucket("alert_time") + 1)).alias("_bucket"))
        close = F.abs(F.unix_micros("event_time") - F.unix_micros("alert_time")) < cooldown_ops.interval_micros(self.cooldown)
        return mentions.join(near, (F.col("company") == F.col("_company")) & (bucket("event_time") == F.col("_bucket")) & close, "left_anti")

    # -- results ---------------------------------------------------------------

    def alerts(self, spark: SparkSession) -> DataFrame:
        alerts = self._read(spark, "alerts")
        if alerts is None:
            return spark.createDataFrame([], "partition int, offset long, company string, alert_time timestamp, message binary")
        return alerts.drop(BATCH_COLUMN)

    def stored(self, spark: SparkSession) -> DataFrame:
        """The stored mentions, partitioned by ``event_date``."""
        return spark.read.parquet(self.path("store")).drop(BATCH_COLUMN)

    def labelled(self, spark: SparkSession) -> DataFrame:
        """Stored rows with ``alerted`` from the cooldown."""
        store = self.stored(spark)
        alerted = self.alerts(spark).select("partition", "offset", F.lit(True).alias("alerted"))
        return store.join(alerted, ["partition", "offset"], "left").withColumn("alerted", F.coalesce(F.col("alerted"), F.lit(False)))


def _state_of(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("company").agg(F.max("alert_time").alias("last_alert_time"), F.count(F.lit(1)).alias("alerts"))


def _total(states: DataFrame) -> DataFrame:
    return states.groupBy("company").agg(F.max("last_alert_time").alias("last_alert_time"), F.sum("alerts").cast("long").alias("alerts"))


def _delta(text: str):
    return dt.timedelta(microseconds=cooldown_ops.interval_micros(text))


@dataclass
class OutboxPipeline:
    """Notifier as a stream: every alert record becomes one addressed report, once.

    ``deliver`` turns a static DataFrame of valid alerts into outbox rows
    (recipient, subject, report).  Alerts already in the outbox are skipped,
    so a record delivered again yields no second message.
    """

    root: str
    deliver: object

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def start(self, records: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        return _start(records, checkpoint, available_now, foreach_batch=self.process)

    def process(self, records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        tag = str(batch_id)
        write_batch(decode.alert_dead_letters(records), self.path("dead_letters"), tag)
        alerts = decode.parse_alert_records(records)
        outbox = read_if_written(spark, self.path("outbox"))
        if outbox is not None:
            done = outbox.where(F.col(BATCH_COLUMN) < batch_id).select("partition", "offset")
            alerts = alerts.join(done, ["partition", "offset"], "left_anti")
        # Kept, since a report reads its alerts more than once.
        alerts = alerts.persist()
        write_batch(self.deliver(alerts), self.path("outbox"), tag)
        alerts.unpersist()

    def outbox(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path("outbox")).drop(BATCH_COLUMN)
