"""Scorer comparison, missing mentions, subjects and reports per source against plain Python."""

import os
from collections import Counter, defaultdict

import pytest

from brandlens.operators.sentiment import sentiment_labels
from brandlens.plans import batch
from brandlens.plans.common import lexicon, output_path
from brandlens.sinks.tables import read_if_written
from tests import reference as ref
from tests.helpers import norm

LABELS = ("negative", "neutral", "positive")


def plain(frame):
    """The rows of a pandas frame as dictionaries with None for missing values."""
    return [{c: norm(v) for c, v in r.items()} for r in frame.astype(object).where(frame.notna(), None).to_dict("records")]


def valid_mentions(tables):
    found = ref.decoded_mentions(tables)
    return plain(found[found.status == "ok"])


def labels_of(spark, tables, texts):
    rows = spark.createDataFrame([(t,) for t in set(texts)], "text string")
    return {r.text: r.sentiment for r in sentiment_labels(rows, "text", lexicon(spark, tables)).collect()}


@pytest.fixture(params=["odd", "sf0.001"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_scorer_agreement(spark, tables):
    words = ref.read(tables, "lexicon")
    mentions = valid_mentions(tables)
    valence = labels_of(spark, tables, [m["tweet"] for m in mentions])
    expected = Counter()
    for m in mentions:
        polarity = round(ref.polarity(m["tweet"], words), 6)
        expected[valence[m["tweet"]], LABELS[1 + (polarity > 0) - (polarity < 0)]] += 1
        if not ref.tokens(m["tweet"]):
            assert valence[m["tweet"]] == "negative" and polarity == 0
    got = {(r.valence_sentiment, r.polarity_sentiment): r.mentions for r in batch.scorer_agreement(spark, tables).collect()}
    assert got == expected


def test_missing_mentions_enter_the_history_once(spark, tables):
    stored = {(r["event_time"], r["company"] or "None", "None" if r["tweet"] is None else r["tweet"]) for r in plain(ref.store_rows(tables))}
    mentions = valid_mentions(tables)
    expected = {(m["partition"], m["offset"]) for m in mentions if (m["event_time"], m["company"], m["tweet"]) not in stored}

    def history():
        rows = read_if_written(spark, output_path(spark, tables, "sentiment_history")).select("partition", "offset").collect()
        assert len(rows) == len(set(rows))
        return {tuple(r) for r in rows}

    for _ in range(2):
        rows = batch.missing_mention_backfill(spark, tables).collect()
        assert sorted((r.partition, r.offset) for r in rows) == sorted(expected) and rows
        assert history() >= expected
    labels = labels_of(spark, tables, [r.tweet for r in rows])
    assert all(r.sentiment == labels[r.tweet] for r in rows)
    # Neither job repeats what the other has written.
    everything = {(m["partition"], m["offset"]) for m in mentions}
    batch.write_sentiment_store(spark, tables)
    assert history() == everything
    assert batch.missing_mention_backfill(spark, tables).count() == len(expected)
    assert history() == everything


def test_subject_reactions(spark, tables):
    terms = set(ref.read(tables, "lexicon").term)
    counts, first = defaultdict(Counter), {}
    for r in plain(ref.store_rows(tables)):
        if None in r.values():
            continue
        words = ref.tokens(r["tweet"])
        named = {w for w in words if w not in terms} | {f"{a} {b}" for a, b in zip(words, words[1:]) if a not in terms and b not in terms}
        for subject in named:
            key = r["company"], subject
            counts[key][r["sentiment"]] += 1
            first[key] = min(first.get(key, r["event_time"]), r["event_time"])
    got = {(r.company, r.subject): (r.negative, r.neutral, r.positive, r.first_time) for r in batch.subject_reactions(spark, tables).collect()}
    assert got == {key: (*[n[label] for label in LABELS], first[key]) for key, n in counts.items()} and got


def test_reports_per_source(spark, tables):
    people = {}
    for r in sorted(plain(ref.read(tables, "subscribers")), key=lambda r: r["id"]):
        if r["name"] is not None:
            people[r["name"]] = r["email"]
    said = [(r.source, r.company, r.tweet) for r in batch.union_mention_sources(spark, tables).collect() if r.tweet is not None]
    lines = [(i, line) for i, text in enumerate(t for t in ref.read(tables, "documents").text if t is not None) for line in text.split("\n")]
    in_line = defaultdict(list)
    for (n, key) in ref.tag_counts([(n, line) for n, (_, line) in enumerate(lines)], list(people)):
        in_line[key].append(lines[n][1])
    labels = labels_of(spark, tables, [t for _, _, t in said] + [line for found in in_line.values() for line in found])
    counts = defaultdict(lambda: defaultdict(Counter))
    for source, company, tweet in said:
        if company in people:
            counts[company][source][labels[tweet]] += 1
    for name in people:
        for line in in_line[name.strip().lower()]:
            counts[name]["web"][labels[line]] += 1
    expected = {
        name: (people[name], "Public pulse for your company " + name, [(source, *[n[label] for label in LABELS]) for source, n in sorted(found.items())])
        for name, found in counts.items()
    }
    for _ in range(2):
        rows = batch.web_and_social_report(spark, tables).collect()
        assert {r.company: (r.recipient, r.subject, [tuple(s) for s in r.sources]) for r in rows} == expected
        assert len(rows) == len(expected) > 0
