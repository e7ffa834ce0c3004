"""Range joins as equi-joins on time buckets.

A condition on time alone plans as a nested-loop join.  Cutting time into
buckets, exploding each interval into the buckets it covers and joining on
(keys, bucket) lets Spark pick a hash or sort-merge join; the exact range
test then runs as a filter on the joined rows.  With the bucket width equal
to the interval length, each interval touches at most two buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def time_bucket(ts: Column, width_micros: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width_micros)).cast("long")


def interval_buckets(start: Column, end: Column, width_micros: int) -> Column:
    """Array of bucket numbers covering [start, end]."""
    return F.sequence(time_bucket(start, width_micros), time_bucket(end, width_micros))


def range_join(
    intervals: DataFrame,
    points: DataFrame,
    keys: list[str],
    start: str,
    end: str,
    point: str,
    width_micros: int,
    start_inclusive: bool = True,
    end_inclusive: bool = False,
) -> DataFrame:
    """Pairs of an interval and a point of the same keys with the point inside the interval.

    ``intervals`` carries ``keys``, ``start`` and ``end``; ``points`` carries
    ``keys`` and ``point``.  The other columns of both sides are kept.
    """
    exploded = intervals.withColumn("_bucket", F.explode(interval_buckets(F.col(start), F.col(end), width_micros)))
    bucketed = points.withColumn("_bucket", time_bucket(F.col(point), width_micros))
    joined = exploded.join(bucketed, [*keys, "_bucket"], "inner")
    lower = F.col(point) >= F.col(start) if start_inclusive else F.col(point) > F.col(start)
    upper = F.col(point) <= F.col(end) if end_inclusive else F.col(point) < F.col(end)
    return joined.where(lower & upper).drop("_bucket")
