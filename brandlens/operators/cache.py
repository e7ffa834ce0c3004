"""Cooldown cache entries: which keys are alive after each cache write.

The cache keeps one value per key with an optional time to live.  After each
write, the live keys are the companies still in cooldown.  A key's write is
its current value from its own time until the key's next write; it is live
until its time to live runs out, or until that next write when it never
expires.  Listing live keys at every write time is a join between those live
intervals and the write times, planned on time buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brandlens.operators.joins import interval_buckets, time_bucket

def next_time_per_key(df: DataFrame, key: str, t: str, block_micros: int = 86_400_000_000) -> DataFrame:
    """Add ``next_t``: the key's next greater time, without one window over a whole key.

    Times are cut into blocks; the next time inside a block comes from a
    window over (key, block), and a block's last row takes the first time of
    the key's next non-empty block, found with a window over per-block
    minima (one row per key and block).
    """
    blocked = df.withColumn("_blk", time_bucket(F.col(t), block_micros))
    inside = Window.partitionBy(key, "_blk").orderBy(t)
    with_inner = blocked.withColumn("_next_in", F.lead(t).over(inside))
    firsts = blocked.groupBy(key, "_blk").agg(F.min(t).alias("_first"))
    nxt_blk = firsts.select(key, "_blk", F.lead("_first").over(Window.partitionBy(key).orderBy("_blk")).alias("_next_blk"))
    return (
        with_inner.join(nxt_blk, [key, "_blk"], "left")
        .withColumn("next_t", F.coalesce(F.col("_next_in"), F.col("_next_blk")))
        .drop("_blk", "_next_in", "_next_blk")
    )


def live_cache_entries(cache_log: DataFrame, bucket_micros: int | None = None, points_per_bucket: int = 16) -> DataFrame:
    """For every distinct write time ``as_of``, each key alive then, with its current write.

    Identical log rows count once; of several writes of a key at one time the
    greatest (value, ttl_ms) wins.  Columns: ``as_of, key, value, set_time,
    expires_at`` (null when the entry never expires).

    Without ``bucket_micros`` the bucket width follows the density of write
    times (about ``points_per_bucket`` per bucket), which keeps both the
    exploded intervals and the pairs tested per bucket in proportion to the
    output.
    """
    writes = (
        cache_log.groupBy("key", "set_time")
        .agg(F.max(F.struct("value", "ttl_ms")).alias("w"))
        .select("key", "set_time", F.col("w.value").alias("value"), F.col("w.ttl_ms").alias("ttl_ms"))
    )
    writes = next_time_per_key(writes, "key", "set_time")
    expires = F.when(F.col("ttl_ms").isNotNull(), F.timestamp_micros(F.unix_micros("set_time") + F.col("ttl_ms") * 1000))
    intervals = writes.withColumn("expires_at", expires).withColumn("_end", F.least(F.col("next_t"), F.col("expires_at")))
    points = cache_log.select(F.col("set_time").alias("as_of")).distinct()
    stats = points.agg(F.max("as_of").alias("m"), F.min("as_of").alias("lo"), F.count(F.lit(1)).alias("n")).collect()[0]
    last_point = stats["m"]
    if last_point is None:
        return intervals.select(
            F.col("set_time").alias("as_of"), "key", "value", "set_time", "expires_at"
        ).where(F.lit(False))
    if bucket_micros is None:
        span = int((stats["m"] - stats["lo"]).total_seconds() * 1_000_000)
        bucket_micros = max(1_000_000, span * points_per_bucket // max(stats["n"], 1))
    # Open intervals end after the last write time; clip them there for bucketing.
    horizon = F.lit(last_point).cast("timestamp")
    bounded = intervals.withColumn("_bend", F.least(F.coalesce(F.col("_end"), horizon), horizon))
    exploded = bounded.withColumn("_bucket", F.explode(interval_buckets(F.col("set_time"), F.col("_bend"), bucket_micros)))
    bucketed = points.withColumn("_bucket", time_bucket(F.col("as_of"), bucket_micros))
    joined = exploded.join(bucketed, "_bucket")
    live = (F.col("as_of") >= F.col("set_time")) & (F.col("_end").isNull() | (F.col("as_of") < F.col("_end")))
    return joined.where(live).select("as_of", "key", "value", "set_time", "expires_at")
