"""Batch jobs, one per supported query.  Each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandlens.functions.labels import LABELS, dominant_label as dominant_label_of
from brandlens.functions.labels import sign_label as sign_label_of
from brandlens.functions.messages import json_message
from brandlens.functions.timefmt import utc_day
from brandlens.operators import approx, cache, cooldown, customers, decode, feed, pulse, reports, store, trends
from brandlens.operators.sentiment import polarity_labels, polarity_score as polarity_of, relabelled, sentiment_labels, term_frequency
from brandlens.operators.sentiment import scorer_agreement as agreement_of
from brandlens.operators.sentiment import valence_scores as valence_of
from brandlens.operators.tagging import lines_naming_companies, tag_company_mentions
from brandlens.plans.common import (
    AS_OF,
    COOLDOWN,
    INSPECTION_MINUTES,
    LOOKUP_NAME,
    REPORT_MINUTES,
    alert_records,
    lexicon,
    mention_records,
    output_path,
    valid_mentions,
)
from brandlens.session import run_dir
from brandlens.sinks.registry import append_registry
from brandlens.sinks.tables import materialised, read_batch, read_if_written, replace_batch
from brandlens.sinks.topics import publish
from brandlens.sources.registry import read_customers
from brandlens.sources.sheets import head_per_source as head_rows
from brandlens.sources.sheets import import_sheet_mentions as import_rows
from brandlens.sources.tables import read_table, table_path
from brandlens.sources.topics import ALERT_TOPIC, MENTION_TOPIC, drop_empty_messages as drop_empty, replay_topic
from brandlens.sources.topics import unwrap_records as unwrap

# --- topic records -----------------------------------------------------------


def replay_mention_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the mention topic from the oldest, each once, bytes unchanged."""
    return replay_topic(mention_records(spark, tables_dir), MENTION_TOPIC)


def unwrap_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message text and record time of every record of the dump (copies kept)."""
    return unwrap(mention_records(spark, tables_dir))


def drop_empty_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mention records whose value has at least one byte."""
    return drop_empty(replay_topic(mention_records(spark, tables_dir), MENTION_TOPIC))


def parse_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every mention record decoded into tweet and company (nulls where unusable)."""
    return decode.parse_mentions(mention_records(spark, tables_dir), MENTION_TOPIC)


def triage_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A status for every mention record; records other than ok go to the dead-letter table."""
    records = replay_topic(mention_records(spark, tables_dir), MENTION_TOPIC)
    path = output_path(spark, tables_dir, "dead_letters/mentions")
    # Written once, so that the topic isn't read and decoded again for the dead letters.
    triaged = materialised(decode.triage_mentions(records), "triaged-mentions")
    replace_batch(triaged.where(F.col("status") != "ok"), path, "triage")
    return triaged


def topic_replay_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay of the mention topic with each message marked empty, malformed or json."""
    return decode.json_status(replay_topic(mention_records(spark, tables_dir), MENTION_TOPIC))


def dead_letter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of records per topic and triage status."""
    return decode.dead_letter_summary(mention_records(spark, tables_dir), alert_records(spark, tables_dir))


def parse_alert_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid alerts; records without a usable company go to the dead-letter table."""
    records = alert_records(spark, tables_dir)
    replace_batch(decode.alert_dead_letters(records), output_path(spark, tables_dir, "dead_letters/alerts"), "parse")
    return decode.parse_alert_records(records)


def _alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.parse_alert_records(alert_records(spark, tables_dir))


def oldest_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first alert to handle from the oldest end of the alert topic."""
    return feed.oldest_alerts(_alerts(spark, tables_dir), 1).select("partition", "offset", "alert_time", "company")


def alert_volume_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.alert_volume_daily(_alerts(spark, tables_dir))


def alert_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.with_subject(_alerts(spark, tables_dir)).select("partition", "offset", "company", "subject")


# --- mentions ----------------------------------------------------------------


def mentioned_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.mentioned_companies(valid_mentions(spark, tables_dir, ("partition", "offset", "event_time", "company")))


def with_row_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = valid_mentions(spark, tables_dir, ("partition", "offset", "event_time"))
    return store.with_row_key(m)


def row_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = mention_records(spark, tables_dir).where(F.col("topic") == MENTION_TOPIC)
    decoded = decode.decode_mentions(records).where(decode.is_valid_mention())
    return store.row_key_collisions(decoded)


def resent_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = mention_records(spark, tables_dir).where(F.col("topic") == MENTION_TOPIC)
    return feed.resent_message_counts(decode.decode_mentions(records))


def record_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.record_lateness_profile(mention_records(spark, tables_dir).unionByName(alert_records(spark, tables_dir)))


def encode_mention_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid mentions as UTF-8 JSON messages, published to the mention topic."""
    m = valid_mentions(spark, tables_dir, ("partition", "offset", "tweet", "company"))
    out = m.select("partition", "offset", json_message("tweet", "company").alias("message"))
    path = run_dir(spark, "encode_mention_messages")
    out.write.parquet(f"{path}/messages")
    written = spark.read.parquet(f"{path}/messages")
    publish(written, MENTION_TOPIC, f"{path}/topics", "encode")
    return written


# --- sentiment ---------------------------------------------------------------


def valence_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valence shares and compound score of every valid mention, with its dominant label."""
    records = mention_records(spark, tables_dir).where(F.col("topic") == MENTION_TOPIC)
    decoded = decode.decode_mentions(records).where(decode.is_valid_mention())
    scored = valence_of(decoded, "tweet", lexicon(spark, tables_dir))
    # Copies are removed after scoring, so the shuffle moves scores, not texts.
    return scored.select(
        "partition", "offset", "company", "neg", "neu", "pos", "compound",
        dominant_label_of(F.col("neg"), F.col("neu"), F.col("pos")).alias("sentiment"),
    ).distinct()


def _decoded_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid mentions with the copies of redelivered records."""
    records = mention_records(spark, tables_dir).where(F.col("topic") == MENTION_TOPIC)
    decoded = decode.decode_mentions(records).where(decode.is_valid_mention())
    return decoded.select("partition", "offset", "event_time", "tweet", "company")


def _stand_in_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mention_records(spark, tables_dir).select("partition", "offset").distinct()


def dominant_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest-share label on stand-in score triples derived from record offsets."""
    o = F.col("offset")
    neg = (F.pmod(o, F.lit(4)) / 4).cast("double")
    neu = (F.pmod(F.floor(o / 4), F.lit(4)) / 4).cast("double")
    pos = F.when(F.pmod(o, F.lit(97)) != 0, (F.pmod(F.floor(o / 16), F.lit(4)) / 4).cast("double"))
    scored = _stand_in_records(spark, tables_dir).select("partition", "offset", neg.alias("neg"), neu.alias("neu"), pos.alias("pos"))
    return scored.withColumn("sentiment", dominant_label_of(F.col("neg"), F.col("neu"), F.col("pos")))


def sign_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upper-case sign labels on stand-in scores derived from record offsets."""
    o = F.col("offset")
    base = ((F.pmod(o, F.lit(9)) - 4) / 4).cast("double")
    score = F.when(F.pmod(o, F.lit(13)) == 0, F.lit(None).cast("double")).when(F.pmod(o, F.lit(17)) == 0, F.lit(float("nan"))).otherwise(base)
    scored = _stand_in_records(spark, tables_dir).select("partition", "offset", score.alias("score"))
    return scored.withColumn("sentiment", sign_label_of(F.col("score"), "upper"))


def _polarity(spark: SparkSession, tables_dir: str, cols: tuple[str, ...]) -> DataFrame:
    records = mention_records(spark, tables_dir).where(F.col("topic") == MENTION_TOPIC)
    decoded = decode.decode_mentions(records).where(decode.is_valid_mention())
    scored = polarity_of(decoded, "tweet", lexicon(spark, tables_dir))
    return scored.select(*cols).distinct()


def polarity_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _polarity(spark, tables_dir, ("partition", "offset", "polarity"))


def polarity_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    from brandlens.functions.labels import polarity_label as label_of

    return _polarity(spark, tables_dir, ("partition", "offset", "polarity")).withColumn("sentiment", label_of(F.col("polarity")))


def batch_polarity_labelling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document labelled by the sign of its polarity; long texts scored whole."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return polarity_labels(docs, "text", lexicon(spark, tables_dir)).select("doc_id", "polarity", "sentiment")


def scorer_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of valid mentions per pair of labels from the valence and the polarity scorer."""
    return agreement_of(_decoded_mentions(spark, tables_dir), "tweet", lexicon(spark, tables_dir))


def lexicon_term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = valid_mentions(spark, tables_dir, ("partition", "offset", "tweet"))
    return term_frequency(m, "tweet", lexicon(spark, tables_dir), read_table(spark, tables_dir, "lexicon"))


def company_daily_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.company_daily_polarity(_polarity(spark, tables_dir, ("partition", "offset", "company", "event_time", "polarity")))


def approx_polarity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_polarity_quantiles(_polarity(spark, tables_dir, ("partition", "offset", "company", "polarity")))


def approx_distinct_companies_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = mention_records(spark, tables_dir).where(F.col("topic") == MENTION_TOPIC)
    return approx.approx_distinct_companies_per_hour(decode.decode_mentions(records).where(decode.is_valid_mention()))


def approx_top_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.top_companies(valid_mentions(spark, tables_dir, ("partition", "offset", "company")), 20)


# --- cooldown ----------------------------------------------------------------


def _cooldown_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid mentions for the cooldown; it removes copies itself, inside its own grouping."""
    records = mention_records(spark, tables_dir).where(F.col("topic") == MENTION_TOPIC)
    return decode.decode_mentions(records).where(decode.is_valid_mention()).select("partition", "offset", "company", "event_time")


def throttle_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cooldown.throttle_alerts(_cooldown_input(spark, tables_dir), COOLDOWN)


def alert_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cooldown.alert_decisions(_cooldown_input(spark, tables_dir), COOLDOWN)


def cooldown_state_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cooldown.cooldown_state(alert_decisions(spark, tables_dir))


def publish_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cooldown alerts as JSON ``{company}`` messages, published to the alert topic."""
    alerts = throttle_alerts(spark, tables_dir)
    path = run_dir(spark, "publish_alerts")
    alerts.withColumn("message", json_message("company")).write.parquet(f"{path}/alerts")
    written = spark.read.parquet(f"{path}/alerts")
    publish(written, ALERT_TOPIC, f"{path}/topics", "alerts", time="alert_time")
    return written


def cooldown_key_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cache.live_cache_entries(read_table(spark, tables_dir, "cache_log"))


# --- registry ----------------------------------------------------------------


def _customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_customers(spark, table_path(tables_dir, "subscribers"))


def load_subscriber_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _customers(spark, tables_dir)


def customers_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customers_named(_customers(spark, tables_dir), LOOKUP_NAME)


def validate_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every signup with its reject reason; rejected rows go to the dead-letter table."""
    checked = customers.validate_signups(read_table(spark, tables_dir, "signups"))
    replace_batch(checked.where(F.col("reject_reason").isNotNull()), output_path(spark, tables_dir, "dead_letters/signups"), "validate")
    return checked


def current_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.current_contacts(_customers(spark, tables_dir))


def duplicate_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.duplicate_registrations(_customers(spark, tables_dir))


def attach_recipient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.attach_recipient(_alerts(spark, tables_dir), _customers(spark, tables_dir)).select(
        "partition", "offset", "company", "subscriber_id", "recipient"
    )


def unregistered_alert_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.unregistered_alert_companies(_alerts(spark, tables_dir), _customers(spark, tables_dir))


def customer_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append accepted signups to the registry under new ids; rerunning the batch changes nothing.

    The batch id is a digest of the signups.  Running the same posts again
    finds the ids they got before; other posts are appended after all earlier
    ones.
    """
    registry = _customers(spark, tables_dir)
    signups = read_table(spark, tables_dir, "signups")
    content = signups.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64(*signups.columns).cast("decimal(20,0)")), F.lit(0))).collect()[0]
    batch = f"signups-{content[0]}-{content[1]}"
    target = output_path(spark, tables_dir, "registry_appends")
    known = registry.select("id", "name", "mobile", "email")
    before = read_if_written(spark, target)
    is_own = F.col("batch_id") == batch
    if before is None or before.where(is_own).isEmpty():
        rejected = customers.validate_signups(signups).where(F.col("reject_reason").isNotNull())
        replace_batch(rejected, output_path(spark, tables_dir, "dead_letters/signups"), batch)
        registered = known if before is None else known.unionByName(before.select(*known.columns))
        append_registry(customers.register_customers(registered, signups).where("is_new"), target, batch)
        before = read_if_written(spark, target)
    old = known.withColumn("is_new", F.lit(False))
    return old if before is None else old.unionByName(before.select(*known.columns, is_own.alias("is_new")))


# --- spreadsheets ------------------------------------------------------------


def import_sheet_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return import_rows(read_table(spark, tables_dir, "sheet_rows"))


def head_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = read_table(spark, tables_dir, "sheet_rows")
    return head_rows(rows, 10).select("sheet_id", "range_name", "row_no", "fetched_at", "cells")


def union_mention_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    topic = valid_mentions(spark, tables_dir)
    return feed.union_mention_sources(topic, read_table(spark, tables_dir, "sheet_rows"))


def sheet_feed_publication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten rows of each range's latest fetch, published once as mention messages."""
    messages, dead = feed.sheet_feed(read_table(spark, tables_dir, "sheet_rows"), 10)
    batch = "sheets"
    replace_batch(dead, output_path(spark, tables_dir, "dead_letters/sheets"), batch)
    target = output_path(spark, tables_dir, "sheet_feed")
    replace_batch(messages, target, batch)
    written = read_batch(messages, target, batch)
    publish(written, MENTION_TOPIC, output_path(spark, tables_dir, "topics"), batch)
    return written.select("sheet_id", "range_name", "row_no", "tweet", "company", "message")


# --- store -------------------------------------------------------------------


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "store_cells")


def _store_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.scan_sentiment_store(_cells(spark, tables_dir))


def _timed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored mentions for jobs that need companies, labels and times, but no texts."""
    return store.scan_without_texts(_cells(spark, tables_dir))


def scan_sentiment_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store_rows(spark, tables_dir)


def latest_store_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.latest_store_versions(_cells(spark, tables_dir))


def parse_stored_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.stored_times(_cells(spark, tables_dir))


def store_label_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.store_label_vocabulary(_cells(spark, tables_dir))


def store_row_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.store_row_quarantine(_cells(spark, tables_dir))


def store_rows_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.rows_to_cells(_store_rows(spark, tables_dir))


def store_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store_rows(spark, tables_dir).select("row_key", "event_time", F.hour("event_time").alias("hour"))


def trailing_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = reports.stored_in_range(_cells(spark, tables_dir), AS_OF, REPORT_MINUTES)
    return rows.select("row_key", "company", "sentiment", "event_time")


def store_window_inspection(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = reports.stored_in_range(_cells(spark, tables_dir), AS_OF, INSPECTION_MINUTES)
    return rows.select("row_key", "company", "sentiment", "event_time")


def _history_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row that changes with the mention records, from their positions and times alone."""
    place = F.xxhash64("topic", "partition", "offset", "timestamp").cast("decimal(20,0)")
    return mention_records(spark, tables_dir).agg(F.count("*").alias("records"), F.coalesce(F.sum(place), F.lit(0)).cast("string").alias("places"))


def write_sentiment_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label valid mentions and write them to the history table, partitioned by event date.

    The batch owns its partitions, so writing it again replaces its own rows.
    Records that are not valid mentions go to the dead-letter table.  What the
    history was made from is kept beside it.
    """
    source = _history_source(spark, tables_dir)
    records = mention_records(spark, tables_dir).where(F.col("topic") == MENTION_TOPIC)
    # Each record is decoded once for both tables; only bad ones keep their text.
    triaged = decode.triage_decoded(records).withColumn("raw", F.when(F.col("status") != "ok", F.col("raw"))).distinct()
    triaged = materialised(triaged, "decoded-mentions")
    dead = triaged.where("status != 'ok'").select("topic", "partition", "offset", F.col("event_time").alias("timestamp"), "status", "raw")
    replace_batch(dead, output_path(spark, tables_dir, "dead_letters/store"), "history")
    valid = triaged.where("status = 'ok'").select("partition", "offset", "event_time", "tweet", "company")
    labelled = sentiment_labels(valid, "tweet", lexicon(spark, tables_dir)).withColumn("event_date", utc_day(F.col("event_time")))
    target = output_path(spark, tables_dir, "sentiment_history")
    replace_batch(labelled, target, "history", partition_by=("event_date",))
    # The history now holds every valid mention, those added one by one included.
    replace_batch(labelled.where("false"), target, "backfill", partition_by=("event_date",))
    replace_batch(source, output_path(spark, tables_dir, "sentiment_history_source"), "history")
    return read_batch(labelled, target, "history").select(
        "event_date", "partition", "offset", "event_time", "company", "tweet", "sentiment"
    )


def missing_mention_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label the valid mentions that the store lacks and add them to the sentiment history.

    A restart can skip mentions, and mentions of one millisecond overwrite one
    another in the store.  Those that the history has already aren't added
    again, and a rerun replaces what it added before.
    """
    missing = store.missing_mentions(_decoded_mentions(spark, tables_dir), _store_rows(spark, tables_dir)).distinct()
    labelled = sentiment_labels(missing, "tweet", lexicon(spark, tables_dir)).withColumn("event_date", utc_day(F.col("event_time")))
    labelled = materialised(labelled, "missing-mentions")
    target = output_path(spark, tables_dir, "sentiment_history")
    known = read_batch(labelled, target, "history").select("partition", "offset")
    replace_batch(labelled.join(known, ["partition", "offset"], "left_anti"), target, "backfill", partition_by=("event_date",))
    return labelled.select("partition", "offset", "event_time", "company", "tweet", "sentiment")


def relabel_sentiment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label all stored mentions again with the current lexicon and show which labels changed.

    Every run writes a history table of its own, partitioned by event date;
    the store itself stays as it is.
    """
    fresh = relabelled(_store_rows(spark, tables_dir), lexicon(spark, tables_dir))
    fresh = fresh.withColumn("event_date", utc_day(F.col("event_time")))
    path = run_dir(spark, "relabelled_history")
    fresh.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(path)
    written = spark.read.schema(fresh.schema).parquet(path)
    return written.select("row_key", "company", "event_time", "old_sentiment", "sentiment", "changed")


# --- reports -----------------------------------------------------------------


def history_hourly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly label counts per company over the six hours before ``AS_OF``, from the sentiment history.

    The history is the date-partitioned table that ``write_sentiment_store``
    writes; it is written anew first if mention records came or went since.
    The range test carries a matching ``event_date`` test, so the scan reads
    only the partitions of the dates in range.
    """
    source = _history_source(spark, tables_dir)
    made_from = read_batch(source, output_path(spark, tables_dir, "sentiment_history_source"), "history")
    history = read_if_written(spark, output_path(spark, tables_dir, "sentiment_history"))
    if history is None or made_from.collect() != source.collect():
        history = write_sentiment_store(spark, tables_dir)
    return reports.hourly_report(reports.trailing_range(history, AS_OF, REPORT_MINUTES))


def _report_rows(spark: SparkSession, tables_dir: str, minutes: int = REPORT_MINUTES) -> DataFrame:
    return reports.stored_in_range(_cells(spark, tables_dir), AS_OF, minutes)


def hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_counts(_report_rows(spark, tables_dir))


def hourly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_report(_report_rows(spark, tables_dir))


def hourly_report_all_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_report(_report_rows(spark, tables_dir), by=())


def hourly_report_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_report_by_date(_report_rows(spark, tables_dir))


def report_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_series(reports.hourly_report(_report_rows(spark, tables_dir)))


def mentions_for_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.mentions_for_alerts(_alerts(spark, tables_dir), _timed_rows(spark, tables_dir), REPORT_MINUTES)


def _delivery(spark: SparkSession, tables_dir: str, alerts: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Addressed reports for ``alerts``, counted over ``rows`` or else over the stored mentions."""
    rows = _timed_rows(spark, tables_dir) if rows is None else rows
    addressed = customers.attach_recipient(reports.alert_reports(alerts, rows, REPORT_MINUTES), _customers(spark, tables_dir))
    return reports.with_subject(addressed).select("partition", "offset", "company", "alert_time", "recipient", "subject", "report")


def alert_report_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One addressed report message per valid alert, written to the outbox.

    Alerts without a usable company go to the dead-letter table.  The outbox
    batch is keyed by the data set, so rerunning replaces it rather than
    sending twice.
    """
    records = alert_records(spark, tables_dir)
    replace_batch(decode.alert_dead_letters(records), output_path(spark, tables_dir, "dead_letters/alerts"), "outbox")
    outbox = _delivery(spark, tables_dir, decode.parse_alert_records(records))
    target = output_path(spark, tables_dir, "outbox")
    replace_batch(outbox, target, "outbox")
    return read_batch(outbox, target, "outbox")


def latest_alert_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A report for each company's latest alert only."""
    latest = reports.latest_alert_per_company(_alerts(spark, tables_dir))
    return _delivery(spark, tables_dir, latest).select(
        "company", "partition", "offset", "alert_time", "recipient", "subject", "report"
    )


# --- trends and tagging --------------------------------------------------------


def weekly_sentiment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.weekly_sentiment_trend(_timed_rows(spark, tables_dir))


def monthly_sentiment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.monthly_sentiment_trend(_timed_rows(spark, tables_dir))


def sentiment_shift_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.sentiment_shift_daily(_timed_rows(spark, tables_dir))


def sentiment_momentum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day rolling net sentiment per company and active day."""
    return trends.sentiment_momentum(_timed_rows(spark, tables_dir), 7)


def competitor_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    competitors = read_table(spark, tables_dir, "competitors")
    return trends.competitor_comparison(_timed_rows(spark, tables_dir), _customers(spark, tables_dir), competitors)


def shift_driver_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten terms behind each weekly shift in a company's sentiment."""
    return trends.shift_driver_terms(_store_rows(spark, tables_dir))


def trend_report_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly and monthly reports for every registered company, written to an outbox.

    A rerun on the same tables replaces its reports and repeats none.
    """
    competitors = read_table(spark, tables_dir, "competitors")
    found = trends.trend_reports(_timed_rows(spark, tables_dir), current_contacts(spark, tables_dir), competitors)
    outbox = reports.with_subject(found).select(
        "company", "period", "period_start", "recipient", "subject", *LABELS, "change", "competitors"
    )
    target = output_path(spark, tables_dir, "trend_outbox")
    replace_batch(outbox, target, "trends")
    return read_batch(outbox, target, "trends")


def web_text_company_tagging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_company_mentions(read_table(spark, tables_dir, "documents"), _customers(spark, tables_dir))


def subject_reactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment counts for every subject that a company's stored mentions name."""
    return pulse.subject_reactions(_store_rows(spark, tables_dir), lexicon(spark, tables_dir))


def web_and_social_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report per mentioned customer with sentiment counts for the topic, spreadsheets and web text.

    The reports go to an outbox; a rerun on the same tables replaces them and
    repeats none.
    """
    words = lexicon(spark, tables_dir)
    said = feed.union_mention_sources(_decoded_mentions(spark, tables_dir), read_table(spark, tables_dir, "sheet_rows"))
    # Copies of a record go after scoring, so the shuffle moves labels, not texts.
    said = sentiment_labels(said.where("tweet IS NOT NULL"), "tweet", words).select("source", "source_ref", "company", "sentiment").distinct()
    lines = lines_naming_companies(read_table(spark, tables_dir, "documents"), _customers(spark, tables_dir))
    outbox = pulse.source_reports(said, sentiment_labels(lines, "line", words), current_contacts(spark, tables_dir))
    target = output_path(spark, tables_dir, "pulse_outbox")
    replace_batch(outbox, target, "pulse")
    return read_batch(outbox, target, "pulse")
