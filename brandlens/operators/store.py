"""The sentiment store: cells to rows and back, versions, audits and row keys.

The store keeps a mention as four text cells (``company``, ``sentiment``,
``tweet``, ``time``) under one row key, each versioned by its cell time.
Readers take the newest version of each cell.  Everything that reads cells
does it in one aggregation keyed by row key, with conditional ``max_by``
picking the newest version per qualifier, so there is a single shuffle with
a map-side combine and no pivot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandlens.functions.labels import STORE_STYLE, canonical_label
from brandlens.functions.text import decode_utf8
from brandlens.functions.timefmt import format_stored_time, parse_stored_time, row_key

QUALIFIERS = ("company", "sentiment", "tweet", "time")
NULL_TEXT = "None"


def newest_cells(cells: DataFrame, qualifiers: tuple[str, ...] = QUALIFIERS) -> DataFrame:
    """One row per row key with the newest value and cell time of each qualifier.

    Columns: ``row_key``, then ``<q>_value`` (bytes) and ``<q>_time`` per
    qualifier; both null when the row key has no such cell.  Copies of a cell
    version are identical, so they need no separate removal.
    """
    aggs = []
    for q in qualifiers:
        mine = F.col("qualifier") == q
        aggs.append(F.max_by(F.when(mine, F.col("value")), F.when(mine, F.col("cell_time"))).alias(f"{q}_value"))
        aggs.append(F.max(F.when(mine, F.col("cell_time"))).alias(f"{q}_time"))
    return cells.groupBy("row_key").agg(*aggs)


def _text(col: str) -> Column:
    """Decoded cell text with the stored null marker turned into null."""
    text = decode_utf8(col)
    return F.when(text != NULL_TEXT, text)


def rows_from_cells(newest: DataFrame) -> DataFrame:
    """Rebuild stored mentions from ``newest_cells`` output.

    ``sentiment`` is normalised to a canonical label (or null).
    ``event_time`` is the parsed time cell; when that is missing or
    unreadable, the company cell's time, else the sentiment cell's.
    """
    parsed = parse_stored_time(decode_utf8("time_value"))
    return newest.select(
        "row_key",
        _text("company_value").alias("company"),
        canonical_label(_text("sentiment_value")).alias("sentiment"),
        _text("tweet_value").alias("tweet"),
        F.coalesce(parsed, F.col("company_time"), F.col("sentiment_time")).alias("event_time"),
    )


def scan_sentiment_store(cells: DataFrame) -> DataFrame:
    """One stored mention per row key: ``row_key, company, sentiment, tweet, event_time``."""
    return rows_from_cells(newest_cells(cells))


def scan_without_texts(cells: DataFrame) -> DataFrame:
    """The stored mentions for reports, which need no texts: the scan skips all ``tweet`` cells.

    Row keys of which only a tweet is stored have no time and no company, and
    are left out.
    """
    return rows_from_cells(newest_cells(cells.where(F.col("qualifier").isin("company", "sentiment", "time")))).drop("tweet")


def latest_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The last row of each key by ``order`` (the newest version wins), with all columns.

    One aggregation keyed by ``key``; the winning row travels as a struct.
    """
    others = [c for c in df.columns if c not in key]
    newest = F.max_by(F.struct(*others), F.struct(*order))
    return df.groupBy(*key).agg(newest.alias("_row")).select(*key, *[F.col(f"_row.{c}").alias(c) for c in others])


def latest_store_versions(cells: DataFrame) -> DataFrame:
    """Newest version of every cell, with the number of distinct versions.

    The cells are partitioned once by cell identity; removing copies and
    choosing the newest version then both run inside those partitions.
    """
    cell = ["row_key", "family", "qualifier"]
    versions = cells.repartition(*cell).groupBy(*cell, "cell_time").agg(F.first("value").alias("value"))
    return versions.groupBy(*cell).agg(
        F.max_by("value", "cell_time").alias("value"),
        F.max("cell_time").alias("cell_time"),
        F.count(F.lit(1)).alias("versions"),
    )


def stored_times(cells: DataFrame) -> DataFrame:
    """The newest time cell of each row key, as text and parsed."""
    newest = newest_cells(cells.where(F.col("qualifier") == "time"), ("time",)).where(F.col("time_time").isNotNull())
    text = decode_utf8("time_value")
    return newest.select("row_key", text.alias("time_text"), parse_stored_time(text).alias("parsed"))


def store_label_vocabulary(cells: DataFrame) -> DataFrame:
    """Audit the label texts in the store: raw text, canonical label, row keys."""
    newest = newest_cells(cells.where(F.col("qualifier") == "sentiment"), ("sentiment",))
    raw = decode_utf8("sentiment_value")
    return (
        newest.where(F.col("sentiment_time").isNotNull())
        .groupBy(raw.alias("raw_label"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("raw_label", canonical_label(F.col("raw_label")).alias("label"), "rows")
    )


def store_row_quarantine(cells: DataFrame) -> DataFrame:
    """Row keys that cannot feed a report as stored, with their sorted problems.

    Problems: ``missing_<q>``, ``none_<q>``, ``bad_utf8_<q>``, ``bad_time``
    and ``unknown_label``.
    """
    newest = newest_cells(cells)
    checks = []
    for q in QUALIFIERS:
        value = F.col(f"{q}_value")
        present = F.col(f"{q}_time").isNotNull()
        checks.append(F.when(~present, F.lit(f"missing_{q}")))
        checks.append(F.when(present & (decode_utf8(value) == NULL_TEXT), F.lit(f"none_{q}")))
        checks.append(F.when(present & ~F.is_valid_utf8(value.cast("string")), F.lit(f"bad_utf8_{q}")))
    time_present = F.col("time_time").isNotNull()
    checks.append(F.when(time_present & parse_stored_time(decode_utf8("time_value")).isNull(), F.lit("bad_time")))
    sentiment_present = F.col("sentiment_time").isNotNull()
    checks.append(F.when(sentiment_present & canonical_label(decode_utf8("sentiment_value")).isNull(), F.lit("unknown_label")))
    problems = F.array_sort(F.array_distinct(F.filter(F.array(*checks), lambda p: p.isNotNull())))
    return newest.select("row_key", problems.alias("problems")).where(F.size("problems") > 0)


def rows_to_cells(rows: DataFrame) -> DataFrame:
    """Turn stored mentions back into four text cells each, versioned by event time.

    Labels are written in the store's style and times in its text format; a
    null is written as the text 'None'.  Narrow: no shuffle.
    """
    label = F.create_map(*[x for k, v in STORE_STYLE.items() for x in (F.lit(k), F.lit(v))])
    cells = F.array(
        F.struct(F.lit("company").alias("qualifier"), F.col("company").alias("value")),
        F.struct(F.lit("sentiment").alias("qualifier"), F.try_element_at(label, F.col("sentiment")).alias("value")),
        F.struct(F.lit("tweet").alias("qualifier"), F.col("tweet").alias("value")),
        F.struct(F.lit("time").alias("qualifier"), format_stored_time(F.col("event_time")).alias("value")),
    )
    return (
        rows.where(F.col("event_time").isNotNull())
        .select("row_key", "event_time", F.explode(cells).alias("cell"))
        .select(
            "row_key",
            F.col("cell.qualifier").alias("qualifier"),
            F.coalesce(F.col("cell.value"), F.lit(NULL_TEXT)).alias("value"),
            F.col("event_time").alias("cell_time"),
        )
    )


def missing_mentions(mentions: DataFrame, rows: DataFrame) -> DataFrame:
    """The mentions that no stored row holds with the same time, company and text.

    A null in a stored row stands for the text 'None' too, as the store
    writes one for the other.
    """
    stored = rows.select("event_time", *[F.coalesce(c, F.lit(NULL_TEXT)).alias(c) for c in ("company", "tweet")])
    return mentions.join(stored, ["event_time", "company", "tweet"], "left_anti")


def with_row_key(mentions: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Add the store row key made from the record time."""
    return mentions.withColumn("row_key", row_key(F.col(time_col)))


def row_key_collisions(mentions: DataFrame) -> DataFrame:
    """Row keys that two or more mentions would share under a time-only key.

    ``mentions`` holds decoded valid mentions (copies allowed).  The last
    write survives: the mention greatest by (event_time, partition, offset).
    Partitioning once by row key lets copy removal and both aggregations run
    without another shuffle.
    """
    keyed = with_row_key(mentions.select("partition", "offset", "event_time", "company")).repartition("row_key")
    once = keyed.distinct()
    per_company = once.groupBy("row_key", "company").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.struct("event_time", "partition", "offset")).alias("last"),
    )
    return (
        per_company.groupBy("row_key")
        .agg(F.sum("n").alias("mentions"), F.max("last").alias("last"), F.count(F.lit(1)).alias("companies"))
        .where(F.col("mentions") >= 2)
        .select(
            "row_key",
            "mentions",
            F.col("last.partition").alias("kept_partition"),
            F.col("last.offset").alias("kept_offset"),
            (F.col("mentions") - 1).alias("lost"),
            "companies",
        )
    )
