"""Feed analytics over decoded records: volumes, resends, lateness, merged feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brandlens.functions.messages import json_message
from brandlens.functions.timefmt import hour_start, utc_day
from brandlens.sources.sheets import latest_fetch


def mentioned_companies(mentions: DataFrame) -> DataFrame:
    """Mentions per (UTC hour, company), whatever the sentiment."""
    return mentions.groupBy(hour_start(F.col("event_time")).alias("hour_start"), "company").agg(F.count(F.lit(1)).alias("mentions"))


def alert_volume_daily(alerts: DataFrame) -> DataFrame:
    """Alerts per company and UTC day."""
    return alerts.groupBy("company", utc_day(F.col("alert_time")).alias("day")).agg(F.count(F.lit(1)).alias("alerts"))


def oldest_alerts(alerts: DataFrame, n: int = 1) -> DataFrame:
    """The first ``n`` alerts by (alert_time, company, partition, offset); a top-k, not a full sort."""
    return alerts.orderBy("alert_time", "company", "partition", "offset").limit(n)


def resent_message_counts(decoded: DataFrame) -> DataFrame:
    """Groups of valid mentions with identical (company, tweet) seen at two or more records.

    ``decoded`` holds decoded mention records (copies allowed).  Texts are
    grouped by a SHA-256 digest, so the shuffles move digests rather than
    texts; the texts of the few resent groups are fetched afterwards with a
    semi-join.
    """
    keyed = decoded.where(F.col("tweet").isNotNull() & F.col("company").isNotNull()).withColumn("_h", F.sha2(F.col("tweet"), 256))
    once = keyed.select("partition", "offset", "company", "_h", "event_time").distinct()
    groups = (
        once.groupBy("company", "_h")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"))
        .where(F.col("copies") >= 2)
    )
    texts = keyed.select("company", "_h", "tweet").join(groups.select("company", "_h"), ["company", "_h"], "left_semi")
    texts = texts.groupBy("company", "_h").agg(F.first("tweet").alias("tweet"))
    return groups.join(texts, ["company", "_h"]).select("company", "tweet", "copies", "first_time", "last_time")


def record_lateness_profile(records: DataFrame, block_offsets: int = 100_000) -> DataFrame:
    """Per (topic, partition): records, late records and the largest lag in seconds.

    A record's lag is the greatest timestamp among records with a smaller
    offset minus its own.  A running maximum over one topic partition would
    run in one task, so offsets are cut into blocks: a small window over
    per-block maxima gives each block the maximum before it, and the running
    maximum inside each block runs in parallel.
    """
    keyed = records.select("topic", "partition", "offset", "timestamp").withColumn(
        "_block", F.floor(F.col("offset") / F.lit(block_offsets)).cast("long")
    )
    once = keyed.repartition("topic", "partition", "_block").distinct()
    block_max = once.groupBy("topic", "partition", "_block").agg(F.max("timestamp").alias("_bmax"))
    before = Window.partitionBy("topic", "partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prior = block_max.select("topic", "partition", "_block", F.max("_bmax").over(before).alias("_prior"))
    inside = Window.partitionBy("topic", "partition", "_block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    running = once.withColumn("_run", F.max("timestamp").over(inside)).join(prior, ["topic", "partition", "_block"], "left")
    ahead = F.greatest(F.col("_run"), F.col("_prior"))
    lag = F.unix_micros(ahead) - F.unix_micros(F.col("timestamp"))
    profiled = running.withColumn("_lag", F.when(ahead.isNotNull(), lag))
    return profiled.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("_lag") > 0, F.lit(1))).alias("late_records"),
        (F.coalesce(F.max(F.when(F.col("_lag") > 0, F.col("_lag"))), F.lit(0)) / F.lit(1_000_000.0)).alias("max_lag_seconds"),
    )


def sheet_mentions(sheet_rows: DataFrame, latest_only: bool = True) -> DataFrame:
    """Spreadsheet rows with at least two cells as mentions, from the latest fetch of each range."""
    rows = latest_fetch(sheet_rows) if latest_only else sheet_rows
    return rows.where(F.size("cells") >= 2).select(
        "sheet_id", "range_name", "row_no", "fetched_at", F.get(F.col("cells"), 0).alias("tweet"), F.get(F.col("cells"), 1).alias("company")
    )


def union_mention_sources(topic_mentions: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """One feed of mentions from the topic and the spreadsheets, duplicates kept (UNION ALL)."""
    topic = topic_mentions.select(
        F.lit("topic").alias("source"),
        F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("source_ref"),
        "event_time",
        "tweet",
        "company",
    )
    sheets = sheet_mentions(sheet_rows).select(
        F.lit("sheet").alias("source"),
        F.concat_ws("|", "sheet_id", "range_name", F.col("row_no").cast("string")).alias("source_ref"),
        F.col("fetched_at").alias("event_time"),
        "tweet",
        "company",
    )
    return topic.unionByName(sheets)


def sheet_feed(sheet_rows: DataFrame, n: int = 10) -> tuple[DataFrame, DataFrame]:
    """Rows 1..n of each range's latest fetch, split into publishable mentions and dead letters.

    Returns ``(messages, dead_letters)``; a message is the JSON object
    ``{tweet, company}`` of cells 1 and 2 as UTF-8 bytes.
    """
    rows = latest_fetch(sheet_rows).where((F.col("row_no") >= 1) & (F.col("row_no") <= n))
    ok = rows.where(F.size("cells") >= 2).select(
        "sheet_id", "range_name", "row_no", F.get(F.col("cells"), 0).alias("tweet"), F.get(F.col("cells"), 1).alias("company")
    )
    messages = ok.withColumn("message", json_message("tweet", "company"))
    dead = rows.where(F.size("cells") < 2).withColumn("reason", F.lit("too_few_cells"))
    return messages, dead
