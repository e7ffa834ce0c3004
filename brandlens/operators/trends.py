"""Sentiment trends over the whole history: periods, day-to-day shifts, peers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brandlens.functions.labels import LABELS, polarity_label
from brandlens.functions.text import tokens
from brandlens.functions.timefmt import month_start, utc_day, week_start


def _complete(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("company").isNotNull() & F.col("sentiment").isNotNull() & F.col("event_time").isNotNull())


def period_label_counts(rows: DataFrame, period: Column, period_name: str) -> DataFrame:
    """Label counts and their total per (company, period); one aggregation, map-side combined."""
    counts = [F.count(F.when(F.col("sentiment") == label, F.lit(1))).alias(label) for label in LABELS]
    return (
        _complete(rows)
        .groupBy("company", period.alias(period_name))
        .agg(*counts)
        .withColumn("total", sum((F.col(label) for label in LABELS), F.lit(0)).cast("long"))
    )


def weekly_sentiment_trend(rows: DataFrame) -> DataFrame:
    """Label counts per company and ISO week (``week_start`` is the Monday)."""
    return period_label_counts(rows, week_start(F.col("event_time")), "week_start")


def monthly_sentiment_trend(rows: DataFrame) -> DataFrame:
    """Label counts per company and calendar month (``month_start`` is its first day)."""
    return period_label_counts(rows, month_start(F.col("event_time")), "month_start")


def sentiment_shift_daily(rows: DataFrame) -> DataFrame:
    """Net sentiment (positives minus negatives) per company and active day, and its change.

    The window runs over daily totals, so a company contributes at most one
    row per day of history to it, however many mentions it has.
    """
    daily = (
        _complete(rows)
        .groupBy("company", utc_day(F.col("event_time")).alias("day"))
        .agg((F.count(F.when(F.col("sentiment") == "positive", 1)) - F.count(F.when(F.col("sentiment") == "negative", 1))).alias("net"))
    )
    w = Window.partitionBy("company").orderBy("day")
    return daily.select(
        "company",
        "day",
        F.col("net").cast("long").alias("net"),
        F.lag("day").over(w).alias("previous_day"),
        (F.col("net") - F.lag("net").over(w)).cast("long").alias("change"),
    )


def company_daily_polarity(scored: DataFrame) -> DataFrame:
    """Daily volume, mean polarity and polarity-label counts per company.

    ``scored`` holds valid mentions (one row each) with a ``polarity``.
    """
    label = polarity_label(F.col("polarity"))
    return scored.groupBy("company", utc_day(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("mentions"),
        F.avg("polarity").alias("mean_polarity"),
        *[F.count(F.when(label == name, F.lit(1))).alias(name) for name in ("positive", "negative", "neutral")],
    )


def competitor_comparison(rows: DataFrame, customers: DataFrame, competitors: DataFrame) -> DataFrame:
    """Each customer's weekly net sentiment against that of the competitors it named.

    ``competitors`` has a ``company`` and one ``competitor`` of it per row.
    Names match whatever their case and outer spaces; repeated pairs count
    once, and companies that name themselves or nobody have no competitor
    there.  One row per customer and week with mentions: ``net_share`` is
    (positives - negatives) / mentions, ``competitor_net_share`` the same over
    the pooled mentions of its ``competitors`` mentioned that week (null
    without any), ``gap`` the difference, and ``rank`` the customer's place
    among them (1 is best; equal shares share a place).
    """

    def key(name: str) -> Column:
        return F.lower(F.trim(F.col(name)))

    weekly = weekly_sentiment_trend(rows.withColumn("company", key("company")))
    weekly = weekly.select("company", "week_start", F.col("total").alias("mentions"), (F.col("positive") - F.col("negative")).alias("net"))
    registered = customers.groupBy(key("name").alias("company")).agg(F.min("name").alias("name")).where("company != ''")
    own = weekly.join(registered, "company")
    pairs = competitors.select(key("company").alias("company"), key("competitor").alias("competitor"))
    pairs = pairs.where("competitor != '' AND company != competitor").distinct()
    others = weekly.select(F.col("company").alias("competitor"), "week_start", F.col("mentions").alias("their_mentions"), F.col("net").alias("their_net"))
    met = own.join(pairs, "company").join(others, ["competitor", "week_start"])
    better = F.col("their_net") * F.col("mentions") > F.col("net") * F.col("their_mentions")
    against = met.groupBy("company", "week_start").agg(
        F.count(F.lit(1)).alias("competitors"),
        (F.sum("their_net") / F.sum("their_mentions")).alias("competitor_net_share"),
        F.count_if(better).alias("better"),
    )
    net_share = F.col("net") / F.col("mentions")
    return own.join(against, ["company", "week_start"], "left").select(
        F.col("name").alias("company"),
        "week_start",
        "mentions",
        net_share.alias("net_share"),
        F.coalesce("competitors", F.lit(0)).cast("long").alias("competitors"),
        "competitor_net_share",
        (net_share - F.col("competitor_net_share")).alias("gap"),
        (F.coalesce("better", F.lit(0)) + 1).cast("long").alias("rank"),
    )


def sentiment_momentum(rows: DataFrame, days: int = 7) -> DataFrame:
    """Rolling net sentiment per company over the last ``days`` calendar days.

    For every (company, active day): that day's mentions and net sentiment
    (positives minus negatives), and their sums over the ``days`` days
    ending that day, with the rolling net share.  A sustained shift shows in
    the rolling share while single noisy days do not.  The window runs over
    daily totals, so a company adds at most one row per day of history.
    """
    daily = (
        _complete(rows)
        .groupBy("company", utc_day(F.col("event_time")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("mentions"),
            (F.count(F.when(F.col("sentiment") == "positive", 1)) - F.count(F.when(F.col("sentiment") == "negative", 1))).alias("net"),
        )
    )
    span = Window.partitionBy("company").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "company",
        "day",
        F.col("mentions").cast("long").alias("mentions"),
        F.col("net").cast("long").alias("net"),
        F.sum("mentions").over(span).cast("long").alias("mentions_window"),
        F.sum("net").over(span).cast("long").alias("net_window"),
    ).withColumn("net_share_window", F.col("net_window") / F.col("mentions_window"))


def shift_driver_terms(rows: DataFrame, top: int = 10) -> DataFrame:
    """The terms that gained most in the mentions behind each weekly shift of a company.

    A week shifts when its net share, (positives - negatives) / mentions,
    differs from that of the company's latest earlier week with mentions.  A
    rise is explained by the terms of positive mentions and a fall by those of
    negative ones.  A term's ``gain`` is the share of these mentions that hold
    it, minus that share in the earlier week.  Returns the ``top`` terms with
    the greatest gain above 0; equal gains go by term.

    Rows with any null are left out.  Mentions are reduced to term counts
    before anything is joined or ranked, so a busy company adds as many rows as
    it has terms.  Shares are compared as whole numbers, free of rounding.
    """
    complete = _complete(rows).where("row_key IS NOT NULL AND tweet IS NOT NULL")
    by_week = Window.partitionBy("company").orderBy("week_start")
    weekly = weekly_sentiment_trend(complete).withColumn("net", F.col("positive") - F.col("negative"))
    before = F.lag(F.struct("week_start", "net", "total", "positive", "negative")).over(by_week)
    shifts = weekly.withColumn("before", before).where("net * before.total != before.net * total")
    rise = F.col("net") * F.col("before.total") > F.col("before.net") * F.col("total")
    shifts = shifts.select(
        "company",
        F.col("week_start").alias("shifted_week"),
        F.when(rise, "positive").otherwise("negative").alias("sentiment"),
        F.when(rise, F.col("positive")).otherwise(F.col("negative")).alias("now_rows"),
        F.when(rise, F.col("before.positive")).otherwise(F.col("before.negative")).alias("before_rows"),
        (F.col("net") / F.col("total") - F.col("before.net") / F.col("before.total")).alias("change"),
        F.explode(F.array(F.struct(F.col("week_start"), F.lit(1).alias("is_now")), F.struct(F.col("before.week_start"), F.lit(0).alias("is_now")))).alias("side"),
    ).select("*", "side.*").drop("side")

    terms = complete.where("sentiment != 'neutral'").select("company", "sentiment", week_start(F.col("event_time")).alias("week_start"), F.explode(F.array_distinct(tokens(F.col("tweet")))).alias("term"))
    counted = terms.groupBy("company", "sentiment", "week_start", "term").agg(F.count(F.lit(1)).alias("holding"))
    shift = ["company", "shifted_week", "now_rows", "before_rows", "change"]
    gains = counted.join(shifts, ["company", "sentiment", "week_start"]).groupBy(*shift, "term").agg(
        F.sum(F.col("holding") * F.col("is_now")).alias("now"), F.sum(F.col("holding") * (1 - F.col("is_now"))).alias("before")
    )

    def whole(name: str) -> Column:
        return F.greatest(F.col(name), F.lit(1)).cast("decimal(18,0)")  # a share of no rows is 0

    lead = F.col("now") * whole("before_rows") - F.col("before") * whole("now_rows")
    strongest = Window.partitionBy("company", "shifted_week").orderBy(F.desc("lead"), "term")
    ranked = gains.withColumn("lead", lead).where("lead > 0").withColumn("rank", F.row_number().over(strongest)).where(F.col("rank") <= top)
    gain = F.col("now") / F.greatest("now_rows", F.lit(1)) - F.col("before") / F.greatest("before_rows", F.lit(1))
    return ranked.select("company", F.col("shifted_week").alias("week_start"), "rank", "term", gain.alias("gain"), "change")


def trend_reports(rows: DataFrame, contacts: DataFrame, competitors: DataFrame) -> DataFrame:
    """Weekly and monthly label counts of every company in ``contacts``, with its competitors.

    ``contacts`` has one ``name`` and ``email`` per company; ``competitors``
    one ``company`` and ``competitor`` per row.  All names match exactly.
    ``change`` compares ``net`` (positives - negatives) with the company's
    latest earlier period of the same kind, and is null for its first.
    ``competitors`` lists those with mentions in the same period by name.
    """
    starts = {"week": week_start(F.col("event_time")), "month": month_start(F.col("event_time"))}
    periods = F.array(*[F.struct(F.lit(kind).alias("period"), start.alias("period_start")) for kind, start in starts.items()])
    # Both kinds of period are counted in one pass over the rows.
    counts = period_label_counts(rows.withColumn("each", F.explode(periods)), F.col("each"), "each")
    counts = counts.select("company", "each.*", *LABELS, (F.col("positive") - F.col("negative")).alias("net"))
    in_order = Window.partitionBy("company", "period").orderBy("period_start")
    own = counts.withColumn("change", F.col("net") - F.lag("net").over(in_order))
    own = own.join(contacts.select(F.col("name").alias("company"), F.col("email").alias("recipient")), "company")
    pairs = competitors.select("company", "competitor").where("company != competitor").distinct()
    others = counts.select(F.col("company").alias("competitor"), "period", "period_start", "net").join(pairs, "competitor")
    others = others.groupBy("company", "period", "period_start").agg(F.sort_array(F.collect_list(F.struct("competitor", "net"))).alias("competitors"))
    none = F.array().cast("array<struct<competitor:string,net:bigint>>")
    return own.join(others, ["company", "period", "period_start"], "left").select(
        "company", "period", "period_start", "recipient", *LABELS, "net", "change", F.coalesce("competitors", none).alias("competitors")
    )
