"""Reports and trends over the store against plain pandas, and what their scans read."""

import datetime as dt
import os

import pandas as pd
import pytest

from brandlens.functions.labels import LABELS
from brandlens.operators import reports, store, trends
from brandlens.plans import batch
from brandlens.plans.common import AS_OF, INSPECTION_MINUTES, REPORT_MINUTES
from tests import reference as ref
from tests.helpers import norm


@pytest.fixture(scope="module")
def large(data_root):
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="module")
def stored(large):
    rows = ref.store_rows(large).dropna(subset=["event_time"])
    rows["t"] = pd.to_datetime(rows.event_time.map(norm), utc=True).dt.tz_localize(None)
    rows["company"] = rows.company.fillna("-")
    return rows


def recent(rows, minutes):
    end = pd.Timestamp(str(AS_OF))
    return rows[(rows.t >= end - pd.Timedelta(minutes=minutes)) & (rows.t < end)]


def counted(rows, *keys):
    rows = rows.dropna(subset=["sentiment"])
    out = {}
    for place, label in zip(zip(*keys), rows.sentiment) if keys else (((), x) for x in rows.sentiment):
        out.setdefault(place, dict.fromkeys(LABELS, 0))[label] += 1
    return {(*place, *counts.values()) for place, counts in out.items()}


def got(df, *keys):
    return {tuple(r) for r in df.na.fill("-", ["company"] if "company" in df.columns else []).select(*keys, *LABELS).collect()}


def test_hourly_reports_match_pandas(spark, large, stored):
    rows = recent(stored, REPORT_MINUTES).dropna(subset=["sentiment"])
    assert len(rows)
    hours = rows.t.dt.hour
    assert got(batch.hourly_report(spark, large), "company", "hour") == counted(rows, rows.company, hours)
    assert got(batch.hourly_report_all_companies(spark, large), "hour") == counted(rows, hours)
    assert got(batch.hourly_report_by_date(spark, large), "company", "hour_start") == counted(rows, rows.company, rows.t.dt.floor("h"))
    long = {(r.company or "-", r.hour, r.sentiment, r.rows) for r in batch.hourly_counts(spark, large).collect()}
    assert long == {(*k, n) for k, n in rows.groupby(["company", hours.rename("hour"), "sentiment"]).size().items()}


def test_inspection_and_hours_match_pandas(spark, large, stored):
    seen = {r.row_key for r in batch.store_window_inspection(spark, large).collect()}
    assert seen == set(recent(stored, INSPECTION_MINUTES).row_key)
    hours = {r.row_key: r.hour for r in batch.store_hour_of_day(spark, large).where("event_time IS NOT NULL").collect()}
    assert hours == dict(zip(stored.row_key, stored.t.dt.hour))


def test_trends_match_pandas(spark, large, stored):
    rows = stored[stored.company != "-"].dropna(subset=["sentiment"])
    week = (rows.t.dt.floor("D") - pd.to_timedelta(rows.t.dt.weekday, unit="D")).dt.date
    month = rows.t.dt.date.map(lambda d: d.replace(day=1))
    assert got(batch.weekly_sentiment_trend(spark, large), "company", "week_start") == counted(rows, rows.company, week)
    assert got(batch.monthly_sentiment_trend(spark, large), "company", "month_start") == counted(rows, rows.company, month)
    value = rows.sentiment.map({"positive": 1, "negative": -1, "neutral": 0})
    daily = value.groupby([rows.company, rows.t.dt.date.rename("day")]).sum()
    expected, last = set(), {}
    for (company, day), net in daily.items():
        before = last.get(company)
        expected.add((company, day, net, before and before[0], before and net - before[1]))
        last[company] = (day, net)
    assert {tuple(r) for r in batch.sentiment_shift_daily(spark, large).collect()} == expected


@pytest.mark.parametrize("minutes", [30, 3000, 90000])
def test_range_scan_equals_a_scan_of_everything(spark, odd, minutes):
    cells = spark.read.parquet(f"{odd}/store_cells.parquet")
    columns = ["row_key", "company", "sentiment", "event_time"]
    whole = reports.trailing_range(store.scan_sentiment_store(cells), AS_OF, minutes).select(*columns)
    part = reports.stored_in_range(cells, AS_OF, minutes).select(*columns)
    assert sorted(map(str, part.collect())) == sorted(map(str, whole.collect()))


def test_reports_never_read_texts(spark, small):
    for job in (batch.trailing_range, batch.hourly_report, batch.report_series, batch.mentions_for_alerts, batch.weekly_sentiment_trend):
        plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
        scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "qualifier" in line]
        assert scans and all("In(qualifier, [company,sentiment,time])" in line for line in scans), job.__name__


def test_competitors_are_those_named(spark):
    # Made-up companies and mentions, all within one week.
    t = dt.datetime(2026, 1, 7)
    labels = {"Acme": ["positive", "negative"], "bolt ": ["positive"], "Bolt": ["positive"], "Core": ["negative"] * 2, "Dune": ["neutral"]}
    rows = spark.createDataFrame([(c, s, t) for c, found in labels.items() for s in found], "company string, sentiment string, event_time timestamp")
    customers = spark.createDataFrame([("Acme",), ("acme ",), ("Core",), ("Dune",), (None,)], "name string")
    pairs = [("Acme", "bolt"), ("Acme", "Bolt "), ("Acme", "Core"), ("Acme", "Acme"), ("Acme", None), ("Core", "ACME"), ("Core", "Nobody")]
    out = trends.competitor_comparison(rows, customers, spark.createDataFrame(pairs, "company string, competitor string"))
    found = {r.company: (r.mentions, r.net_share, r.competitors, r.competitor_net_share, r.gap, r["rank"]) for r in out.collect()}
    assert found == {"Acme": (2, 0.0, 2, 0.0, 0.0, 2), "Core": (2, -1.0, 1, 0.0, -1.0, 2), "Dune": (1, 0.0, 0, None, None, 1)}
