"""Approximate aggregates for dashboards over very large feeds.

Sketch-based aggregates merge partial states map-side, so a hot company or
hour costs one small state per task rather than a large shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandlens.functions.timefmt import hour_start


def approx_distinct_companies_per_hour(mentions: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct companies mentioned per UTC hour.

    By default the count is exact: a first aggregation keeps the distinct
    (hour, company) pairs, combined map-side, and a second counts them per
    hour.  The pairs are bounded by hours x companies, however large the
    feed, so this costs little more than a sketch and has no error; a
    HyperLogLog sketch misses small counts by one when two companies share a
    register.  With ``rsd`` a HyperLogLog++ sketch of that relative error is
    used instead, for hours with very many distinct companies.  Copies of a
    record carry the same company, so no copy removal is needed.
    """
    hour = hour_start(F.col("event_time")).alias("hour_start")
    if rsd is not None:
        return mentions.groupBy(hour).agg(F.approx_count_distinct("company", rsd).cast("double").alias("companies"))
    pairs = mentions.select(hour, "company").distinct()
    return pairs.groupBy("hour_start").agg(F.count(F.lit(1)).cast("double").alias("companies"))


def top_companies(mentions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most mentioned companies with their mention counts.

    Counts are exact: a per-company count is an aggregation with a map-side
    combine, as cheap as any sketch, and the top-k runs without a full sort.
    """
    counts = mentions.groupBy("company").agg(F.count(F.lit(1)).cast("double").alias("mentions"))
    return counts.orderBy(F.col("mentions").desc(), "company").limit(k)


def approx_polarity_quantiles(scored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per company: exact mention count and approximate median and 90th percentile polarity.

    ``percentile_approx`` keeps a bounded summary per company and task, with
    rank error at most ``1 / accuracy`` of the company's mentions.
    """
    q = F.percentile_approx("polarity", [0.5, 0.9], accuracy)
    return scored.groupBy("company").agg(F.count(F.lit(1)).alias("mentions"), q.alias("_q")).select(
        "company", "mentions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )
