"""Hourly sentiment reports over the store, and the per-alert report outbox.

The notifier sends, for each alert, the counts of stored mentions per hour
of day and label over the preceding six hours.  Reports group by hour of
day (0-23): a range that crosses midnight orders 0, 1, 2 before 21, 22, 23,
and the same hour of two dates merges.  ``hourly_report_by_date`` keeps
calendar hours instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brandlens.functions.labels import LABELS
from brandlens.functions.text import decode_utf8
from brandlens.functions.timefmt import hour_start, parse_stored_time
from brandlens.operators.joins import range_join
from brandlens.operators.store import scan_without_texts

REPORT_MINUTES = 360
SUBJECT_PREFIX = "Public pulse for your company "
HOUR_MICROS = 3_600_000_000


def _as_ts(as_of: str | dt.datetime) -> Column:
    return F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else F.lit(as_of)


def _bounds(as_of: str | dt.datetime, minutes: int) -> tuple[Column, Column]:
    end = _as_ts(as_of)
    return end - F.expr(f"INTERVAL {int(minutes)} MINUTES"), end


def trailing_range(rows: DataFrame, as_of: str | dt.datetime, minutes: int = REPORT_MINUTES) -> DataFrame:
    """Stored rows with ``as_of - minutes <= event_time < as_of``.

    The time test pushes into a Parquet scan of a stored table, and on a
    table partitioned by ``event_date`` the matching date test prunes
    partitions.
    """
    start, end = _bounds(as_of, minutes)
    in_range = (F.col("event_time") >= start) & (F.col("event_time") < end)
    if "event_date" in rows.columns:
        # The same range on the partition column lets a dated table skip partitions.
        in_range = in_range & (F.col("event_date") >= F.to_date(start)) & (F.col("event_date") <= F.to_date(end))
    return rows.where(in_range)


def stored_in_range(cells: DataFrame, as_of: str | dt.datetime, minutes: int = REPORT_MINUTES) -> DataFrame:
    """The stored mentions of a trailing range, without their texts, straight from the store's cells.

    A mention's time is one of its time texts or cell times, so only row keys
    with such a value in the range can belong to it.  The others are dropped
    by a semi-join before any mention is put together.
    """
    start, end = _bounds(as_of, minutes)
    told = F.when(F.col("qualifier") == "time", parse_stored_time(decode_utf8("value"))).otherwise(F.col("cell_time"))
    short = cells.where(F.col("qualifier").isin("company", "sentiment", "time"))
    near = short.where((told >= start) & (told < end)).select(F.col("row_key").alias("near_key"))
    kept = short.join(near, F.col("row_key").eqNullSafe(F.col("near_key")), "left_semi")
    return trailing_range(scan_without_texts(kept), as_of, minutes)


def _label_counts() -> list[Column]:
    return [F.count(F.when(F.col("sentiment") == label, F.lit(1))).alias(label) for label in LABELS]


def hourly_counts(rows: DataFrame, by: tuple[str, ...] = ("company",)) -> DataFrame:
    """Rows per ``by`` keys, hour of day and label; null labels are left out."""
    return (
        rows.where(F.col("sentiment").isNotNull())
        .groupBy(*by, F.hour("event_time").alias("hour"), "sentiment")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def hourly_report(rows: DataFrame, by: tuple[str, ...] = ("company",)) -> DataFrame:
    """Hour of day by label counts per ``by`` keys, one column per label, 0 when none.

    Hours without rows are absent.  Conditional counts replace a pivot, so
    there is one aggregation with a map-side combine.
    """
    return rows.where(F.col("sentiment").isNotNull()).groupBy(*by, F.hour("event_time").alias("hour")).agg(*_label_counts())


def hourly_report_by_date(rows: DataFrame, by: tuple[str, ...] = ("company",)) -> DataFrame:
    """Label counts per ``by`` keys and calendar hour (``hour_start``)."""
    return (
        rows.where(F.col("sentiment").isNotNull())
        .groupBy(*by, hour_start(F.col("event_time")).alias("hour_start"))
        .agg(*_label_counts())
    )


def report_series(report: DataFrame) -> DataFrame:
    """One plot series per label: three rows per (company, hour), ordered.

    ``position`` ranks a company's rows by label, then hour.  A company has at
    most 24 x 3 rows, so the window stays small whatever the data size.
    """
    long = report.select(
        "company",
        "hour",
        F.explode(F.array(*[F.struct(F.lit(label).alias("sentiment"), F.col(label).alias("rows")) for label in LABELS])).alias("s"),
    ).select("company", F.col("s.sentiment").alias("sentiment"), "hour", F.col("s.rows").alias("rows"))
    w = Window.partitionBy("company").orderBy("sentiment", "hour")
    return long.withColumn("position", F.row_number().over(w))


def _scoped(df: DataFrame, scope: str) -> DataFrame:
    """With ``scope="all"`` every row shares one company key, so reports pool all companies."""
    if scope == "company":
        return df
    if scope == "all":
        return df.withColumn("company", F.lit("*"))
    raise ValueError(f"unknown scope {scope!r}")


def mentions_for_alerts(alerts: DataFrame, rows: DataFrame, minutes: int = REPORT_MINUTES, scope: str = "company") -> DataFrame:
    """Pairs (alert, stored row) of one company with ``alert_time - minutes < event_time <= alert_time``.

    Planned as an equi-join on (company, time bucket) with the bucket as wide
    as the range, so each alert meets at most two buckets.  ``scope="all"``
    pairs each alert with the rows of every company instead.
    """
    if scope not in ("company", "all"):
        raise ValueError(f"unknown scope {scope!r}")
    width = int(minutes) * 60_000_000
    windows = alerts.select(
        "partition",
        "offset",
        "company",
        "alert_time",
        (F.col("alert_time") - F.expr(f"INTERVAL {int(minutes)} MINUTES")).alias("_start"),
    )
    stored = rows.where(F.col("company").isNotNull() & F.col("event_time").isNotNull()).select(
        "row_key", F.col("company").alias("_row_company"), "event_time", "sentiment"
    )
    if scope == "company":
        stored = stored.withColumnRenamed("_row_company", "company")
        keys = ["company"]
    else:
        keys = []
    joined = range_join(windows, stored, keys, "_start", "alert_time", "event_time", width, start_inclusive=False, end_inclusive=True)
    return joined.select("partition", "offset", "row_key", "company", "alert_time", "event_time", "sentiment")


# What happens to an alert's range at one instant: a mention enters it, or leaves it again from the
# earliest hour that it touches or from the hour after that one, or an alert is raised.
ENTERED, LEFT_FIRST, LEFT_SECOND, ALERTED = range(4)


def _merged_cells(cells: Column) -> Column:
    """``cells`` with one element per hour of day."""
    def summed(hour: Column) -> Column:
        same = F.filter(cells, lambda c: c["hour"] == hour)
        return F.struct(hour.alias("hour"), *[F.aggregate(same[label], F.lit(0).cast("long"), lambda total, n: total + n).alias(label) for label in LABELS])

    return F.transform(F.array_distinct(F.transform(cells, lambda c: c["hour"])), summed)


def alert_reports(
    alerts: DataFrame, rows: DataFrame, minutes: int = REPORT_MINUTES, block_minutes: int = 5, scope: str = "company"
) -> DataFrame:
    """For every alert, the hour-of-day label counts of its company over ``(alert_time - minutes, alert_time]``.

    Returns ``alerts`` with a column ``report``,
    ``array<struct<hour, negative, neutral, positive>>`` ascending by hour,
    with only hours that have rows, and empty when none qualify.

    Overlapping ranges would repeat a busy company's rows in thousands of
    reports if joined row by row.  Instead every mention enters the range at
    its own time and leaves it ``minutes`` later, and an alert reads how many
    have done so within its calendar hour.  That is a running count inside
    its block of ``block_minutes`` plus the sum of the hour's blocks before.
    The hours between come from hourly totals, looked up once per block.  So
    no window spans more than one block of one company or its block totals,
    and each alert is one row throughout.  Work grows with rows plus alerts,
    not with their product.

    ``scope="all"`` counts the rows of every company in each report, as the
    original notifier does.
    """
    minutes = int(minutes)
    hours_back = max(-(-minutes // 60), 1)  # from an alert's hour to the earliest one that its range touches

    def hour_of(micros: Column) -> Column:
        return ((micros - F.pmod(micros, F.lit(HOUR_MICROS))) / HOUR_MICROS).cast("long")

    def block_of(micros: Column) -> Column:
        """Calendar hour and block within it as one number."""
        return hour_of(micros) * 60 + F.floor(F.pmod(micros, F.lit(HOUR_MICROS)) / F.lit(int(block_minutes) * 60_000_000))

    stored = _scoped(rows.where(F.col("company").isNotNull() & F.col("sentiment").isNotNull() & F.col("event_time").isNotNull()), scope)
    came = F.unix_micros("event_time")
    left = came + minutes * 60_000_000
    steps = F.array(
        F.struct(came.alias("at"), F.lit(ENTERED).alias("step")),
        F.struct(left.alias("at"), F.when(hour_of(left) - hour_of(came) == hours_back, LEFT_FIRST).otherwise(LEFT_SECOND).alias("step")),
    )
    asked = alerts.select(F.struct(*alerts.columns).alias("alert"), "company", F.unix_micros("alert_time").alias("at"), F.lit(ALERTED).alias("step"))
    events = stored.select("company", "sentiment", F.inline(steps)).unionByName(_scoped(asked, scope), allowMissingColumns=True)
    events = events.withColumn("block", block_of(F.col("at")))

    tallies = {f"{label} {step}": F.count(F.when((F.col("step") == step) & (F.col("sentiment") == label), 1)) for step in (ENTERED, LEFT_FIRST, LEFT_SECOND) for label in LABELS}

    # An alert comes after the steps of its own instant: a mention at its time is inside, one at the range's start outside.
    so_far = Window.partitionBy("company", "block").orderBy("at", "step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = events.select("company", "block", "step", "alert", *[tally.over(so_far).alias(name) for name, tally in tallies.items()]).where(F.col("step") == ALERTED)

    blocks = events.groupBy("company", "block").agg(*[tally.alias(name) for name, tally in tallies.items()], F.max(F.col("step") == ALERTED).alias("asked"))
    blocks = blocks.withColumn("h", F.floor(F.col("block") / 60)).repartition("company")
    of_hour = Window.partitionBy("company", "h").orderBy("block")
    whole_hour = of_hour.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(
        "company", "block", "h", "asked",
        *[(F.sum(name).over(of_hour) - F.col(name)).alias(f"{name} before") for name in tallies],
        *[F.sum(f"{label} {step}").over(whole_hour).alias(f"{label} {step} in all") for step in (ENTERED, LEFT_FIRST) for label in LABELS],
        F.lead("block").over(of_hour).isNull().alias("last"),
    )

    def cell(hour: Column, counts: list[Column]) -> Column:
        return F.struct(F.pmod(hour, F.lit(24)).cast("int").alias("hour"), *[n.alias(label) for n, label in zip(counts, LABELS)])

    between = Window.partitionBy("company").orderBy("h").rangeBetween(1 - hours_back, -1)
    total = cell(F.col("h"), [F.col(f"{label} {ENTERED} in all") for label in LABELS])
    hours = F.collect_list(F.when(F.col("last"), total)).over(between) if hours_back > 1 else F.filter(F.array(total), lambda _: F.lit(False))
    blocks = blocks.withColumn("hours", hours).where("asked").drop("asked", "last")

    def until_alert(step: int) -> list[Column]:
        return [F.col(f"{label} {step}") + F.col(f"{label} {step} before") for label in LABELS]

    still_in = [F.col(f"{label} {LEFT_FIRST} in all") - gone for label, gone in zip(LABELS, until_alert(LEFT_FIRST))]
    cells = F.concat("hours", F.array(cell(F.col("h") - hours_back, still_in), cell(F.col("h"), until_alert(ENTERED))))
    if minutes < 60 * hours_back or hours_back > 23:
        cells = _merged_cells(F.concat(cells, F.array(cell(F.col("h") - hours_back + 1, [-gone for gone in until_alert(LEFT_SECOND)]))))
    report = F.array_sort(F.filter(cells, lambda c: sum((c[label] for label in LABELS), F.lit(0)) > 0))
    empty = F.array().cast("array<struct<hour:int,negative:bigint,neutral:bigint,positive:bigint>>")
    return inside.join(blocks, ["company", "block"], "left").select("alert.*", F.coalesce(report, empty).alias("report"))


def with_subject(alerts: DataFrame, prefix: str = SUBJECT_PREFIX) -> DataFrame:
    """Add the report subject line, built from the company name as decoded."""
    return alerts.withColumn("subject", F.concat(F.lit(prefix), F.col("company")))


def latest_alert_per_company(alerts: DataFrame) -> DataFrame:
    """Each company's latest alert by (alert_time, partition, offset)."""
    return alerts.groupBy("company").agg(F.max(F.struct("alert_time", "partition", "offset")).alias("a")).select(
        "company", F.col("a.partition").alias("partition"), F.col("a.offset").alias("offset"), F.col("a.alert_time").alias("alert_time")
    )
