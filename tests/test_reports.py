"""Trailing ranges, hourly reports and per-alert reports."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from brandlens.operators import reports
from brandlens.plans import batch

AS_OF = dt.datetime(2024, 1, 16, 3, 0, 0)


def _rows(spark, rows):
    return spark.createDataFrame(rows, "row_key string, company string, sentiment string, event_time timestamp")


def test_range_edges(spark):
    start = AS_OF - dt.timedelta(minutes=360)
    rows = _rows(spark, [("a", "x", "positive", start), ("b", "x", "positive", AS_OF)])
    assert [r.row_key for r in reports.trailing_range(rows, AS_OF, 360).collect()] == ["a"]
    alerts = spark.createDataFrame([(0, 1, "x", AS_OF)], "partition int, offset long, company string, alert_time timestamp")
    assert [r.row_key for r in reports.mentions_for_alerts(alerts, rows, 360).collect()] == ["b"]


def test_zero_fill_without_missing_hours(spark):
    rows = _rows(spark, [("a", "x", "positive", dt.datetime(2024, 1, 1, 1, 5)), ("b", "x", "negative", dt.datetime(2024, 1, 1, 3, 5))])
    got = sorted(tuple(r) for r in reports.hourly_report(rows).collect())
    assert got == [("x", 1, 0, 0, 1), ("x", 3, 1, 0, 0)]
    series = reports.report_series(reports.hourly_report(rows)).orderBy("position").collect()
    assert [(r.sentiment, r.hour, r.rows, r.position) for r in series][:3] == [("negative", 1, 0, 1), ("negative", 3, 1, 2), ("neutral", 1, 0, 3)]


def _brute_reports(alerts, rows, minutes=360):
    out = {}
    for a in alerts:
        counts = {}
        for r in rows:
            if r.company == a.company and r.sentiment is not None and r.event_time is not None:
                if a.alert_time - dt.timedelta(minutes=minutes) < r.event_time <= a.alert_time:
                    counts.setdefault(r.event_time.hour, Counter())[r.sentiment] += 1
        out[(a.partition, a.offset)] = [(h, c["negative"], c["neutral"], c["positive"]) for h, c in sorted(counts.items())]
    return out


def test_alert_reports_match_brute_force(spark, data_root):
    import os

    for folder in ("sf0.01", "odd"):
        tables = os.path.join(data_root, folder)
        alerts = batch._alerts(spark, tables).collect()
        rows = batch.scan_sentiment_store(spark, tables).collect()
        expected = _brute_reports(alerts, rows)
        got = {(r.partition, r.offset): [tuple(e) for e in r.report] for r in batch.alert_report_delivery(spark, tables).collect()}
        assert got == expected, folder


def test_alert_reports_edges_and_short_ranges(spark):
    t = dt.datetime(2024, 1, 1, 6, 30)
    rows = _rows(
        spark,
        [
            ("a", "x", "positive", t - dt.timedelta(minutes=360)),  # exactly at the start: out
            ("b", "x", "negative", t - dt.timedelta(minutes=359)),
            ("c", "x", "neutral", t),  # the alert's own time: in
            ("d", "x", "positive", t + dt.timedelta(seconds=1)),
            ("e", "x", "positive", dt.datetime(2024, 1, 1, 3, 0)),
            ("f", "y", "positive", dt.datetime(2024, 1, 1, 3, 0)),
        ],
    )
    alerts = spark.createDataFrame([(0, 1, "x", t), (0, 2, "z", t), (0, 3, "x", dt.datetime(2024, 1, 1, 3, 10))], "partition int, offset long, company string, alert_time timestamp")
    for minutes in (360, 20, 61):
        for block in (1, 5, 60):
            got = {(r.partition, r.offset): [tuple(e) for e in r.report] for r in reports.alert_reports(alerts, rows, minutes, block).collect()}
            assert got == _brute_reports(alerts.collect(), rows.collect(), minutes), (minutes, block)


def test_alert_reports_over_long_and_uneven_ranges(spark):
    first = dt.datetime(2024, 1, 1)
    times = [first + dt.timedelta(minutes=37 * i % 4000) for i in range(150)]
    rows = _rows(spark, [(str(i), "xy"[i % 3 == 0], ("negative", "neutral", "positive")[i % 3 - i % 2], t) for i, t in enumerate(times)])
    alerts = [(0, i, "xyz"[i % 3], t) for i, t in enumerate(times[::6])]
    alerts = spark.createDataFrame(alerts, "partition int, offset long, company string, alert_time timestamp")
    for minutes in (0, 60, 90, 1440, 1530):
        got = {(r.partition, r.offset): [tuple(e) for e in r.report] for r in reports.alert_reports(alerts, rows, minutes).collect()}
        assert got == _brute_reports(alerts.collect(), rows.collect(), minutes), minutes


def test_delivery_has_one_row_per_alert(spark, small):
    out = batch.alert_report_delivery(spark, small)
    assert out.count() == batch.parse_alert_records(spark, small).count()
    assert out.where(~F.col("subject").startswith("Public pulse for your company ")).count() == 0


def test_latest_alert_reports_pick_latest(spark, small):
    latest = {r.company: (r.alert_time, r.partition, r.offset) for r in batch.latest_alert_reports(spark, small).collect()}
    alerts = batch._alerts(spark, small).collect()
    for a in alerts:
        assert latest[a.company] >= (a.alert_time, a.partition, a.offset)


def test_sentiment_momentum_matches_python(spark, odd):
    from tests import reference as ref

    rows = ref.store_rows(odd).dropna(subset=["company", "sentiment", "event_time"])
    from tests.helpers import norm

    rows["day"] = rows.event_time.map(lambda t: norm(t).date())
    daily = rows.groupby(["company", "day"]).agg(
        mentions=("sentiment", "size"), net=("sentiment", lambda s: int((s == "positive").sum() - (s == "negative").sum()))
    ).reset_index()
    expected = {}
    for r in daily.itertuples():
        recent = daily[(daily.company == r.company) & (daily.day <= r.day) & (daily.day > r.day - dt.timedelta(days=7))]
        expected[(r.company, r.day)] = (r.mentions, r.net, int(recent.mentions.sum()), int(recent.net.sum()))
    got = {(r.company, r.day): (r.mentions, r.net, r.mentions_window, r.net_window) for r in batch.sentiment_momentum(spark, odd).collect()}
    assert got == expected


def test_all_companies_scope(spark):
    t = dt.datetime(2024, 1, 1, 6, 30)
    rows = _rows(spark, [("a", "x", "positive", t), ("b", "y", "negative", t - dt.timedelta(minutes=5)), ("c", None, "neutral", t)])
    alerts = spark.createDataFrame([(0, 1, "x", t)], "partition int, offset long, company string, alert_time timestamp")
    pooled = reports.alert_reports(alerts, rows, scope="all").collect()[0].report
    assert [tuple(e) for e in pooled] == [(6, 1, 0, 1)]
    pairs = {r.row_key for r in reports.mentions_for_alerts(alerts, rows, scope="all").collect()}
    assert pairs == {"a", "b"}


def test_preview_prints_untruncated(spark, capsys):
    from brandlens.sinks.console import preview

    long_text = "x" * 60
    preview(spark.createDataFrame([(long_text,)], "t string"))
    assert long_text in capsys.readouterr().out


def test_history_report_prunes_dates_and_matches_labels(spark, data_root):
    import os

    tables = os.path.join(data_root, "sf0.1")
    report = batch.history_hourly_report(spark, tables)
    plan = report._jdf.queryExecution().executedPlan().toString()
    partition_filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "event_date" in partition_filters
    got = sorted(tuple(r) for r in report.collect())
    history = batch.write_sentiment_store(spark, tables)
    rows = reports.trailing_range(history, "2026-02-16 03:00:00", 360)
    expected = sorted(tuple(r) for r in reports.hourly_report(rows).collect())
    assert got == expected and got


def test_history_write_is_idempotent(spark, small):
    first = sorted(tuple(r) for r in batch.write_sentiment_store(spark, small).collect())
    second = sorted(tuple(r) for r in batch.write_sentiment_store(spark, small).collect())
    assert first == second and len(first) == len({(r[1], r[2]) for r in first})
