"""Feed analytics and approximate aggregates against plain pandas."""

import math
import os
from collections import Counter

import pytest

from brandlens.plans import batch
from tests import reference as ref
from tests.helpers import norm


def _valid(tables):
    m = ref.decoded_mentions(tables)
    return m[m.status == "ok"].copy()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mentioned_companies_and_approximations(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    valid = _valid(tables)
    valid["hour_start"] = valid.event_time.map(lambda t: norm(t).replace(minute=0, second=0, microsecond=0))
    exact = Counter(zip(valid.hour_start, valid.company))
    got = {(norm(r.hour_start), r.company): r.mentions for r in batch.mentioned_companies(spark, tables).collect()}
    assert got == dict(exact)

    per_hour = valid.groupby("hour_start").company.nunique().to_dict()
    approx = {norm(r.hour_start): r.companies for r in batch.approx_distinct_companies_per_hour(spark, tables).collect()}
    assert approx.keys() == per_hour.keys()
    assert all(abs(approx[h] - n) <= 0.05 * n for h, n in per_hour.items())

    counts = valid.company.value_counts()
    c20 = sorted(counts.values, reverse=True)[min(19, len(counts) - 1)]
    top = {r.company: r.mentions for r in batch.approx_top_companies(spark, tables).collect()}
    assert len(top) == min(20, len(counts))
    assert all(c in top for c, n in counts.items() if n > 1.01 * c20)
    assert all(counts[c] >= 0.99 * c20 and abs(v - counts[c]) <= 0.01 * counts[c] for c, v in top.items())


def test_polarity_quantiles_ranks(spark, odd):
    lex = ref.read(odd, "lexicon")
    valid = _valid(odd)
    valid["polarity"] = valid.tweet.map(lambda t: ref.polarity(t, lex))
    got = {r.company: r for r in batch.approx_polarity_quantiles(spark, odd).collect()}
    for company, g in valid.groupby("company"):
        values = sorted(g.polarity)
        n = len(values)
        assert got[company].mentions == n
        for q, v in ((0.5, got[company].p50), (0.9, got[company].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-12]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n), (company, q)


def test_resent_message_counts(spark, odd):
    valid = _valid(odd)
    groups = valid.groupby(["company", "tweet"])
    expected = {
        k: (len(g), norm(g.event_time.min()), norm(g.event_time.max())) for k, g in groups if len(g) >= 2
    }
    got = {(r.company, r.tweet): (r.copies, norm(r.first_time), norm(r.last_time)) for r in batch.resent_message_counts(spark, odd).collect()}
    assert got == expected


def test_sheet_feed_and_union(spark, odd):
    rows = ref.read(odd, "sheet_rows")
    latest = rows[rows.fetched_at == rows.groupby(["sheet_id", "range_name"]).fetched_at.transform("max")]
    two = latest[latest.cells.map(len) >= 2]
    feed = latest[(latest.row_no >= 1) & (latest.row_no <= 10)]
    published = {(r.sheet_id, r.range_name, r.row_no): (r.tweet, r.company) for r in batch.sheet_feed_publication(spark, odd).collect()}
    assert published == {(r.sheet_id, r.range_name, r.row_no): (r.cells[0], r.cells[1]) for r in feed.itertuples() if len(r.cells) >= 2}
    union = batch.union_mention_sources(spark, odd)
    sheet_refs = {r.source_ref for r in union.where("source = 'sheet'").collect()}
    assert sheet_refs == {f"{r.sheet_id}|{r.range_name}|{r.row_no}" for r in two.itertuples()}
    assert union.where("source = 'topic'").count() == len(_valid(odd))


def test_dead_letter_summary_by_topic(spark, odd):
    mentions = ref.decoded_mentions(odd)
    got = {}
    for r in batch.dead_letter_summary(spark, odd).collect():
        got[(r.topic, r.status)] = got.get((r.topic, r.status), 0) + r.records
    assert {s: n for (t, s), n in got.items() if t == "mentions"} == mentions.status.value_counts().to_dict()
    alerts = ref.records_once(ref.read(odd, "alert_records"))
    assert sum(n for (t, _s), n in got.items() if t == "notification") == int((alerts.topic == "notification").sum())
