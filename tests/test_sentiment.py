"""Lexicon scorers: hand-worked cases and a plain-Python polarity over real texts."""

import os

import pytest
from pyspark.sql import functions as F

from brandlens.functions.labels import dominant_label, sign_label
from brandlens.operators.sentiment import Lexicon, polarity_score, valence_scores
from brandlens.plans import batch
from tests import reference as ref

LEX = Lexicon(
    (
        ("good", "word", 2.0, 0.6, None),
        ("bad", "word", -2.0, -0.7, None),
        ("slow", "word", -1.0, -0.3, None),
        ("very", "booster", 0.293, None, 1.3),
        ("not", "negator", None, None, None),
        ("but", "contrast", None, None, None),
    )
)

VALENCE = [
    ("good", 0, 0, 1, 0.4588, "positive"),
    ("good!", 0, 0, 1, 0.5093, "positive"),
    ("very good", 0, 0.233, 0.767, 0.5095, "positive"),
    ("not good", 0.713, 0.287, 0, -0.357, "negative"),
    ("service is BAD", 0.651, 0.349, 0, -0.5766, "negative"),
    ("slow but good", 0.231, 0.154, 0.615, 0.5423, "positive"),
    ("the service is good", 0, 0.5, 0.5, 0.4588, "neutral"),
    ("the service is bad", 0.5, 0.5, 0, -0.4588, "negative"),
    ("good bad", 0.5, 0, 0.5, 0, "negative"),
    ("", 0, 0, 0, 0, "negative"),
]


def test_valence_hand_worked_cases(spark):
    df = spark.createDataFrame([(t,) for t, *_ in VALENCE] + [(None,)], "t string")
    out = valence_scores(df, "t", LEX).withColumn("label", dominant_label(F.col("neg"), F.col("neu"), F.col("pos")))
    got = {r.t: r for r in out.collect()}
    for text, neg, neu, pos, compound, label in VALENCE:
        r = got[text]
        assert (r.neg, r.neu, r.pos) == pytest.approx((neg, neu, pos), abs=1e-9), text
        assert r.compound == pytest.approx(compound, abs=1e-4), text
        assert r.label == label, text
    assert got[None].neg is None and got[None].label is None


def test_polarity_rules(spark):
    cases = {"good": 0.6, "very bad": -0.91, "not good": -0.3, "not very good": -0.39, "good bad": -0.05, "nothing here": 0.0, "": 0.0}
    df = spark.createDataFrame([(t,) for t in cases] + [(None,)], "t string")
    got = {r.t: r.polarity for r in polarity_score(df, "t", LEX).collect()}
    for text, value in cases.items():
        assert got[text] == pytest.approx(value, abs=1e-9), text
    assert got[None] is None


def test_polarity_scores_no_python_in_plan(spark, small):
    plan = batch.polarity_score(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_polarity_matches_python(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    lex = ref.read(tables, "lexicon")
    mentions = ref.decoded_mentions(tables)
    valid = mentions[mentions.status == "ok"]
    expected = {(int(r.partition), int(r.offset)): ref.polarity(r.tweet, lex) for r in valid.itertuples()}
    got = {(r.partition, r.offset): r.polarity for r in batch.polarity_score(spark, tables).collect()}
    assert got.keys() == expected.keys()
    bad = [k for k in got if abs(got[k] - expected[k]) > 1e-9]
    assert not bad, [(k, got[k], expected[k]) for k in bad[:5]]
    labels = {(r.partition, r.offset): r.sentiment for r in batch.polarity_label(spark, tables).collect()}
    for k, p in expected.items():
        rp = round(p, 6)
        assert labels[k] == ("positive" if rp > 0 else "negative" if rp < 0 else "neutral")


def test_sign_label_nulls_and_nan(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (2.0,), (None,), (float("nan"),)], "s double")
    got = [r[0] for r in df.select(sign_label(F.col("s"))).collect()]
    assert got == ["NEGATIVE", "NEUTRAL", "POSITIVE", None, None]


def test_document_polarity_scores_whole_texts(spark, small):
    docs = ref.read(small, "documents")
    lex = ref.read(small, "lexicon")
    got = {r.doc_id: r.polarity for r in batch.batch_polarity_labelling(spark, small).collect()}
    assert len(got) == len(docs)
    for r in docs.itertuples():
        expected = ref.polarity(r.text, lex)
        assert (got[r.doc_id] is None) == (expected is None)
        if expected is not None:
            assert got[r.doc_id] == pytest.approx(expected, abs=1e-9)


def test_term_frequency_counts(spark, odd):
    lex = ref.read(odd, "lexicon")
    mentions = ref.decoded_mentions(odd)
    valid = mentions[mentions.status == "ok"]
    terms = set(lex.term)
    mcount, occ = dict.fromkeys(terms, 0), dict.fromkeys(terms, 0)
    for t in valid.tweet:
        toks = ref.tokens(t)
        for term in set(toks) & terms:
            mcount[term] += 1
            occ[term] += toks.count(term)
    got = {r.term: (r.mentions, r.occurrences) for r in batch.lexicon_term_frequency(spark, odd).collect()}
    assert got == {t: (mcount[t], occ[t]) for t in terms}
