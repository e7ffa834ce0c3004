"""Relabelled history, terms behind shifts and period reports against plain Python."""

import datetime as dt
import os
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from brandlens.operators.sentiment import relabelled
from brandlens.plans import batch, streaming
from brandlens.plans.common import lexicon
from tests import reference as ref
from tests.helpers import norm

LABELS = ("negative", "neutral", "positive")


def stored(tables):
    rows = ref.store_rows(tables)
    return [{c: norm(v) for c, v in r.items()} for r in rows.astype(object).where(rows.notna(), None).to_dict("records")]


def monday(time):
    return time.date() - dt.timedelta(days=time.weekday())


def test_relabelled_history(spark, odd, tmp_path):
    rows = batch.relabel_sentiment_history(spark, odd).collect()
    tweets = {r["row_key"]: r for r in stored(odd) if r["tweet"] is not None}
    assert sorted(r.row_key for r in rows) == sorted(tweets)
    labels = defaultdict(set)
    for r in rows:
        assert r.old_sentiment == tweets[r.row_key]["sentiment"] and r.changed == (r.old_sentiment != r.sentiment)
        labels[tweets[r.row_key]["tweet"]].add(r.sentiment)
    assert all(len(found) == 1 for found in labels.values())
    # Labelling the written history once more changes nothing.
    relabelled(batch.scan_sentiment_store(spark, odd), lexicon(spark, odd)).write.parquet(str(tmp_path / "history"))
    history = spark.read.parquet(str(tmp_path / "history")).drop("old_sentiment", "changed")
    assert relabelled(history, lexicon(spark, odd)).where("changed").count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_terms_behind_shifts(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    weeks, terms = defaultdict(Counter), defaultdict(Counter)
    for r in stored(tables):
        if None not in r.values():
            week = monday(r["event_time"])
            weeks[r["company"], week][r["sentiment"]] += 1
            terms[r["company"], week, r["sentiment"]].update(set(ref.tokens(r["tweet"])))
    expected = {}
    for company, week in weeks:
        earlier = [w for c, w in weeks if c == company and w < week]
        if not earlier:
            continue
        sides = [weeks[company, week], weeks[company, max(earlier)]]
        now, then = [Fraction(s["positive"] - s["negative"], s.total()) for s in sides]
        if now == then:
            continue
        label = "positive" if now > then else "negative"
        held = [terms[company, w, label] for w in (week, max(earlier))]
        gains = [(Fraction(n, sides[0][label]) - Fraction(held[1][t], sides[1][label] or 1), t) for t, n in held[0].items()]
        best = sorted((g for g in gains if g[0] > 0), key=lambda g: (-g[0], g[1]))[:10]
        for rank, (gain, term) in enumerate(best, 1):
            expected[company, week, rank] = (term, pytest.approx(float(gain)), pytest.approx(float(now - then)))
    got = {(r.company, r.week_start, r.rank): (r.term, r.gain, r.change) for r in batch.shift_driver_terms(spark, tables).collect()}
    assert got == expected and got


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_period_reports(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    counts = defaultdict(Counter)
    for r in stored(tables):
        if r["company"] is not None and r["sentiment"] is not None and r["event_time"] is not None:
            counts[r["company"], "week", monday(r["event_time"])][r["sentiment"]] += 1
            counts[r["company"], "month", r["event_time"].date().replace(day=1)][r["sentiment"]] += 1
    net = {k: c["positive"] - c["negative"] for k, c in counts.items()}
    contacts = {r.name: r.email for r in batch.current_contacts(spark, tables).collect()}
    rivals = defaultdict(set)
    for r in spark.read.parquet(f"{tables}/competitors.parquet").collect():
        if r.competitor is not None and r.competitor != r.company:
            rivals[r.company].add(r.competitor)
    expected = {}
    for (company, kind, start), c in counts.items():
        if company in contacts:
            earlier = [s for other, k, s in counts if (other, k) == (company, kind) and s < start]
            change = net[company, kind, start] - net[company, kind, max(earlier)] if earlier else None
            others = [(o, net[o, kind, start]) for o in sorted(rivals[company]) if (o, kind, start) in net]
            expected[company, kind, start] = (contacts[company], f"Public pulse for your company {company}", *[c[label] for label in LABELS], change, others)
    for _ in range(2):  # a rerun repeats no report
        rows = batch.trend_report_delivery(spark, tables).collect()
        assert {tuple(r[:3]): (*r[3:9], [tuple(o) for o in r.competitors]) for r in rows} == expected
        assert len(rows) == len(expected) > 0


def test_prompt_decisions(spark, odd):
    by_company = defaultdict(list)
    for r in streaming.prompt_alerts(spark, odd).collect():
        by_company[r.company].append((r.event_time, r.alerted))
    valid = batch.parse_mentions(spark, odd).where("tweet IS NOT NULL AND company IS NOT NULL")
    assert sum(map(len, by_company.values())) == valid.select("partition", "offset").distinct().count()
    cooldown = dt.timedelta(seconds=9)
    for decisions in by_company.values():
        alerts = sorted(t for t, alerted in decisions if alerted)
        assert all(b - a >= cooldown for a, b in zip(alerts, alerts[1:]))
        assert all(alerted or any(abs(t - a) < cooldown for a in alerts) for t, alerted in decisions)


def test_reports_for_live_alerts(spark, small):
    rows = streaming.live_alert_reports(spark, small).collect()
    alerts = batch.throttle_alerts(spark, small).collect()
    assert sorted((r.company, r.alert_time) for r in rows) == sorted((a.company, a.alert_time) for a in alerts)
    labelled = defaultdict(list)
    scored = batch.valence_scores(spark, small).select("partition", "offset", "sentiment")
    for r in batch.parse_mentions(spark, small).join(scored, ["partition", "offset"]).select("company", "event_time", "sentiment").collect():
        labelled[r.company].append((r.event_time, r.sentiment))
    for r in rows:
        hours = defaultdict(Counter)
        for time, label in labelled[r.company]:
            if r.alert_time - dt.timedelta(minutes=360) < time <= r.alert_time:
                hours[time.hour][label] += 1
        assert [tuple(h) for h in r.report] == [(h, *[c[label] for label in LABELS]) for h, c in sorted(hours.items())] != []
