"""Decoding topic records into mentions and alerts, and triaging bad records.

Every function here is narrow (no shuffle) unless it says otherwise, so it
runs unchanged on a stream.  Removing redelivered copies is left to the
caller (``sources.topics.once_per_record``), after it has projected the
columns it needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandlens.functions.text import decode_utf8, is_empty_bytes, is_json_text, looks_like_object, trim_json

MENTION_SCHEMA = "tweet STRING, company STRING"
ALERT_SCHEMA = "company STRING"

# Strict JSON: no single-quoted strings, no NaN or Infinity.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def _parse(text: Column, schema: str) -> Column:
    """Parse ``text``, free of white space around it, into a struct; null unless it is one JSON object."""
    return F.when(looks_like_object(text), F.from_json(text, schema, JSON_OPTIONS))


def _has_fields(text: Column, schema: str, *fields: str) -> Column:
    """Whether ``text`` is one JSON object with all ``fields``; within the lambda it is parsed once for all of them."""
    parsed = _parse(trim_json(text), schema)
    return F.exists(F.array(parsed), lambda m: reduce(Column.__and__, [m[f].isNotNull() for f in fields]))


def _decode(records: DataFrame, schema: str, time: str, keep: tuple[str, ...]) -> DataFrame:
    """``keep``, the record time as ``time`` and the fields of ``schema``.

    Text and parsed object each come out of a one-row generator.  Spark would
    otherwise decode the bytes for every test of the text, parse the text for
    every field, and do both again for a filter on the fields.
    """
    texts = records.select(*keep, F.col("timestamp").alias(time), F.explode(F.array(trim_json(decode_utf8("value")))).alias("_text"))
    return texts.select(*keep, time, F.explode(F.array(_parse(F.col("_text"), schema))).alias("_parsed")).select(*keep, time, "_parsed.*")


def decode_mentions(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Decode every record into ``tweet`` and ``company``; no record is dropped.

    Fields are matched by exact name.  A string field is taken as is; a
    number or boolean becomes its JSON text; a missing field or JSON null is
    null.  Null, empty and malformed values, bare scalars and arrays give
    null for both.  ``event_time`` is the record time.
    """
    return _decode(records, MENTION_SCHEMA, "event_time", keep)


def is_valid_mention() -> Column:
    """A valid mention has both a tweet and a company; empty text is valid."""
    return F.col("tweet").isNotNull() & F.col("company").isNotNull()


def valid_mentions(decoded: DataFrame) -> DataFrame:
    return decoded.where(is_valid_mention())


def mention_status(value: str = "value") -> Column:
    """Triage status of a mention record: empty, malformed, incomplete or ok."""
    text = decode_utf8(value)
    # A complete mention is already one JSON object, so the full JSON-text
    # check (a second parse) only runs for the records that are not ok.
    return (
        F.when(is_empty_bytes(value), "empty")
        .when(_has_fields(text, MENTION_SCHEMA, "tweet", "company"), "ok")
        .when(~is_json_text(text), "malformed")
        .otherwise("incomplete")
    )


def triage_mentions(records: DataFrame) -> DataFrame:
    """Give every record exactly one status and its decoded text (null when empty)."""
    text = decode_utf8("value")
    return records.select(
        "partition",
        "offset",
        mention_status().alias("status"),
        F.when(~is_empty_bytes("value"), text).alias("raw"),
    )


def json_status(records: DataFrame) -> DataFrame:
    """Replay triage: 'empty', 'malformed' (not one JSON text) or 'json', with the payload text."""
    text = decode_utf8("value")
    status = F.when(is_empty_bytes("value"), "empty").when(~is_json_text(text), "malformed").otherwise("json")
    return records.select(
        "partition",
        "offset",
        F.col("timestamp").alias("event_time"),
        status.alias("status"),
        F.when(~is_empty_bytes("value"), text).alias("payload"),
    )


def decode_alerts(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Decode alert records into ``alert_time`` and ``company`` (null when unusable)."""
    return _decode(records, ALERT_SCHEMA, "alert_time", keep)


def alert_status(value: str = "value") -> Column:
    """Triage status of an alert record: empty, malformed, incomplete or ok."""
    text = decode_utf8(value)
    return (
        F.when(is_empty_bytes(value), "empty")
        .when(_has_fields(text, ALERT_SCHEMA, "company"), "ok")
        .when(~is_json_text(text), "malformed")
        .otherwise("incomplete")
    )


def parse_alert_records(records: DataFrame) -> DataFrame:
    """Valid alerts, one per record: ``partition, offset, alert_time, company``.

    Records without a usable company (null, empty, malformed, bare values,
    missing or null field) are left out; ``alert_dead_letters`` lists them.
    Shuffles once to drop redelivered copies.
    """
    decoded = decode_alerts(records.select("partition", "offset", "value", "timestamp"))
    return decoded.where(F.col("company").isNotNull()).distinct()


def alert_dead_letters(records: DataFrame) -> DataFrame:
    """Alert records that carry no usable company, with their status and text."""
    unusable = _decode(records, ALERT_SCHEMA, "timestamp", ("topic", "partition", "offset", "value")).where(F.col("company").isNull())
    return unusable.select("topic", "partition", "offset", "timestamp", alert_status().alias("status"), decode_utf8("value").alias("raw")).distinct()


def parse_mentions(records: DataFrame, topic: str | None = "mentions") -> DataFrame:
    """Decoded mention records of one topic, each record once.

    Columns: ``partition, offset, event_time, tweet, company``.  Shuffles
    once, on (partition, offset), to drop redelivered copies.
    """
    if topic is not None:
        records = records.where(F.col("topic") == topic)
    return decode_mentions(records).distinct()


def triage_decoded(records: DataFrame) -> DataFrame:
    """Decode every mention record once and give it its triage status and text.

    Columns: ``topic, partition, offset, event_time, tweet, company, status,
    raw``.  The JSON is parsed once per record; the JSON-text check behind
    'malformed' (a second parse) runs only for records that are not valid
    mentions.  Useful where both the valid mentions and the dead letters of
    the same records are needed, as in a persisted micro-batch.
    """
    decoded = decode_mentions(records, keep=("topic", "partition", "offset", "value"))
    valid = F.col("tweet").isNotNull() & F.col("company").isNotNull()
    text = decode_utf8("value")
    status = F.when(is_empty_bytes("value"), "empty").when(valid, "ok").when(~is_json_text(text), "malformed").otherwise("incomplete")
    return decoded.select(
        "topic", "partition", "offset", "event_time", "tweet", "company", status.alias("status"),
        F.when(~is_empty_bytes("value"), text).alias("raw"),
    )


def dead_letter_summary(mention_records: DataFrame, alert_records: DataFrame, mention_topic: str = "mentions", alert_topic: str = "notification") -> DataFrame:
    """Daily record counts per topic and status, to watch feed quality.

    The records of both dumps are triaged by their topic, mention rules for
    the mention topic and alert rules for the alert topic; other topics are
    skipped.  Copies are removed before counting, then counts are aggregated
    with a map-side combine.
    """
    cols = ["topic", "partition", "offset", "timestamp", "value"]
    records = mention_records.select(*cols).unionByName(alert_records.select(*cols)).where(F.col("topic").isin(mention_topic, alert_topic))
    status = F.when(F.col("topic") == mention_topic, mention_status()).otherwise(alert_status())
    once = records.select("topic", "partition", "offset", "timestamp", status.alias("status")).distinct()
    return once.groupBy("topic", F.to_date("timestamp").alias("day"), "status").agg(F.count(F.lit(1)).alias("records"))
