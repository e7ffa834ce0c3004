"""The per-company cooldown against a sequential scan."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from brandlens.operators.cooldown import alert_decisions, cooldown_state, throttle_alerts
from brandlens.plans import batch
from tests import reference as ref

T0 = dt.datetime(2026, 1, 5, 10, 0, 0)


def _mentions(spark, rows):
    return spark.createDataFrame(
        [(p, o, c, T0 + dt.timedelta(seconds=s)) for p, o, c, s in rows], "partition int, offset long, company string, event_time timestamp"
    )


def test_example_sequence(spark):
    secs = [0, 5, 8, 10, 18, 19, 40]
    m = _mentions(spark, [(0, i, "acme", s) for i, s in enumerate(secs)])
    got = sorted((r.alert_time - T0).total_seconds() for r in throttle_alerts(m, "9 seconds").collect())
    assert got == [0, 10, 19, 40]
    dec = {int((r.event_time - T0).total_seconds()): ((r.last_alert_time - T0).total_seconds(), r.alerted) for r in alert_decisions(m, "9 seconds").collect()}
    assert dec[5] == (0, False) and dec[8] == (0, False) and dec[18] == (10, False) and dec[19] == (19, True)


def test_companies_are_independent_and_one_instant_alerts_once(spark):
    m = _mentions(spark, [(0, 1, "acme", 0), (0, 2, "Acme", 0), (1, 1, "acme", 0), (0, 3, "acme ", 0)])
    got = {(r.partition, r.offset) for r in throttle_alerts(m).collect()}
    assert got == {(0, 1), (0, 2), (0, 3)}


@pytest.mark.parametrize("cooldown,width", [("9 seconds", None), ("9 seconds", "4 seconds"), ("1 hour", "10 minutes"), ("2 minutes", "1 day"), ("1 hour", None)])
def test_matches_sequential_scan(spark, medium, cooldown, width):
    from brandlens.operators.cooldown import interval_micros

    mentions = ref.decoded_mentions(medium)
    valid = mentions[mentions.status == "ok"]
    expected = ref.cooldown_alerts(valid, interval_micros(cooldown))
    m = batch._cooldown_input(spark, medium)
    got = {(r.partition, r.offset) for r in throttle_alerts(m, cooldown, width).collect()}
    assert got == expected


def test_hot_company_split_across_chunks(spark):
    # One made-up company with a mention every 700 ms for two hours, cut into
    # chunks much shorter than the span; chains cross every chunk boundary.
    rows = [(i % 3, i, "hot", i * 0.7) for i in range(10_000)]
    m = spark.createDataFrame(
        [(p, o, c, T0 + dt.timedelta(seconds=s)) for p, o, c, s in rows], "partition int, offset long, company string, event_time timestamp"
    )
    pdf = m.toPandas()
    expected = ref.cooldown_alerts(pdf, 9_000_000)
    for width in ("30 seconds", "7 seconds", "1 hour"):
        got = {(r.partition, r.offset) for r in throttle_alerts(m, "9 seconds", width).collect()}
        assert got == expected, width
    for rows in (7, 100, 200_000):
        got = {(r.partition, r.offset) for r in throttle_alerts(m, "9 seconds", rows_per_chunk=rows).collect()}
        assert got == expected, rows


def test_decisions_law_and_state(spark, odd):
    m = batch._cooldown_input(spark, odd)
    dec = alert_decisions(m, "9 seconds", rows_per_chunk=20)
    assert dec.count() == m.distinct().count()
    late = F.unix_micros("event_time") - F.unix_micros("last_alert_time")
    assert dec.where(~F.col("alerted") & ~(late < 9_000_000)).count() == 0
    state = {r.company: r for r in cooldown_state(dec).collect()}
    alerts = throttle_alerts(m, "9 seconds").groupBy("company").agg(F.count(F.lit(1)).alias("n"), F.max("alert_time").alias("t"))
    for r in alerts.collect():
        assert state[r.company].alerts == r.n and state[r.company].last_alert_time == r.t


def test_alert_messages_parse_back(spark, small):
    out = batch.publish_alerts(spark, small)
    parsed = out.select("company", F.from_json(F.col("message").cast("string"), "company string").getField("company").alias("back"))
    assert parsed.where(~F.col("company").eqNullSafe(F.col("back"))).count() == 0
    assert out.count() == batch.throttle_alerts(spark, small).count()


@pytest.mark.parametrize("folder", ["odd"])
def test_registered_job_matches_scan(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    mentions = ref.decoded_mentions(tables)
    expected = ref.cooldown_alerts(mentions[mentions.status == "ok"], 9_000_000)
    assert {(r.partition, r.offset) for r in batch.throttle_alerts(spark, tables).collect()} == expected
