"""Plan shapes and partitioning properties of the main jobs."""

import datetime as dt

from pyspark.sql import functions as F

from brandlens.operators.cooldown import chunked, throttle_alerts
from brandlens.plans import batch
from tests.reference import cooldown_alerts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scorers_run_without_python(spark, small):
    for job in (batch.valence_scores, batch.polarity_score, batch.dominant_label, batch.sign_label, batch.batch_polarity_labelling):
        plan = _plan(job(spark, small))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, job.__name__


def test_range_join_is_an_equi_join(spark, small):
    plan = _plan(batch.mentions_for_alerts(spark, small))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_topic_filter_reaches_the_scan(spark, small):
    plan = _plan(batch.parse_mentions(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,mentions)]" in scan
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint,timestamp:timestamp>" in scan


def test_cooldown_result_ignores_input_partitioning(spark, odd):
    m = batch._cooldown_input(spark, odd)
    a = {(r.partition, r.offset) for r in throttle_alerts(m.repartition(3)).collect()}
    b = {(r.partition, r.offset) for r in throttle_alerts(m.repartition(17, "company"), rows_per_chunk=50).collect()}
    assert a == b


def test_no_chunk_exceeds_its_rows_even_in_a_burst(spark):
    t0 = dt.datetime(2026, 1, 5)
    # Made-up feed: one company is mentioned all day but mostly within one minute, another once an hour.
    rows = [("busy", t0 + dt.timedelta(seconds=i * 60), 0) for i in range(1440)] + [("busy", t0 + dt.timedelta(milliseconds=i), 1) for i in range(20_000)]
    rows += [("quiet", t0 + dt.timedelta(hours=h), 0) for h in range(24)]
    df = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "company string, event_time timestamp, partition int, offset long")
    prepared = df.select("company", F.unix_micros("event_time").alias("t"), "partition", "offset")
    sizes = chunked(prepared.unionByName(prepared), 1000).groupBy("company", "chunk").agg(F.count("*").alias("n"), F.min("t").alias("lo"), F.max("t").alias("hi")).collect()
    assert sum(r.n for r in sizes) == len(rows) and max(r.n for r in sizes) <= 1000
    busy = sorted((r.chunk, r.lo, r.hi) for r in sizes if r.company == "busy")
    assert len(busy) >= 21 and all(a[2] <= b[1] for a, b in zip(busy, busy[1:]))
    expected = cooldown_alerts(df.toPandas(), 9_000_000)
    assert {(r.partition, r.offset) for r in throttle_alerts(df, rows_per_chunk=1000).collect()} == expected
