"""Decoding and triage of topic records."""

import os

import pytest
from pyspark.sql import functions as F

from brandlens.operators import decode
from brandlens.plans import batch
from tests import reference as ref
from tests.helpers import diff, rows_of_pandas, rows_of_spark

# Made-up message values covering the decoding rules.
CASES = [
    (b'{"tweet":"good","company":"acme"}', "good", "acme", "ok"),
    (b'{"tweet":42,"company":"acme","x":1}', "42", "acme", "ok"),
    (b'{"tweet":"","company":"acme"}', "", "acme", "ok"),
    (b'{"tweet":true,"company":"acme"}', "true", "acme", "ok"),
    (b'{"tweet":"good"}', "good", None, "incomplete"),
    (b'{"Tweet":"good","company":"acme"}', None, "acme", "incomplete"),
    (b'{"tweet":null,"company":"acme"}', None, "acme", "incomplete"),
    (b'"message"', None, None, "incomplete"),
    (b"[1,2]", None, None, "incomplete"),
    (b"null", None, None, "incomplete"),
    (b'{"tweet":', None, None, "malformed"),
    (b"   ", None, None, "malformed"),
    (b"{'tweet':'a','company':'b'}", None, None, "malformed"),
    (b'{"tweet":"a","company":"b"} xyz', None, None, "malformed"),
    (b'{"tweet":NaN,"company":"b"}', None, None, "malformed"),
    (b'{"tweet":"caf\xc3\xa9 \xff","company":"b"}', "café �", "b", "ok"),
    (b"", None, None, "empty"),
    (None, None, None, "empty"),
]


def test_decoding_cases(spark):
    rows = [(i, v) for i, (v, *_rest) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "offset long, value binary").select(
        F.lit(0).alias("partition"), "offset", "value", F.current_timestamp().alias("timestamp")
    )
    decoded = {r.offset: r for r in decode.decode_mentions(df).collect()}
    status = {r.offset: r.status for r in decode.triage_mentions(df).collect()}
    for i, (_v, tweet, company, st) in enumerate(CASES):
        assert (decoded[i].tweet, decoded[i].company) == (tweet, company), CASES[i]
        assert status[i] == st, CASES[i]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_parse_and_triage_match_python_json(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    expected = ref.decoded_mentions(tables)
    got = batch.parse_mentions(spark, tables)
    cols = ["partition", "offset", "event_time", "tweet", "company"]
    assert rows_of_spark(got, cols) == rows_of_pandas(expected, cols)
    tri = rows_of_spark(batch.triage_mentions(spark, tables), ["partition", "offset", "status", "raw"])
    exp = rows_of_pandas(expected.assign(raw=expected.raw), ["partition", "offset", "status", "raw"])
    assert tri == exp, diff(tri, exp)


def test_replay_triage_statuses(spark, odd):
    expected = ref.decoded_mentions(odd)
    expected["status"] = expected.status.map({"empty": "empty", "malformed": "malformed"}).fillna("json")
    got = rows_of_spark(batch.topic_replay_triage(spark, odd), ["partition", "offset", "status", "payload"])
    assert got == rows_of_pandas(expected, ["partition", "offset", "status", "raw"])


def test_dead_letter_summary_counts_every_record_once(spark, odd):
    summary = batch.dead_letter_summary(spark, odd)
    mentions = ref.decoded_mentions(odd)
    got = {r.status: r.records for r in summary.where("topic = 'mentions'").groupBy("status").agg(F.sum("records").alias("records")).collect()}
    assert got == mentions.status.value_counts().to_dict()


def test_unwrap_keeps_every_row(spark, odd):
    assert batch.unwrap_records(spark, odd).count() == len(ref.read(odd, "mention_records"))


def test_unwrap_decodes_like_python(spark, odd):
    from collections import Counter

    from tests.helpers import norm

    records = ref.read(odd, "mention_records")
    expected = Counter((ref.decode(v), norm(t)) for v, t in zip(records.value, records.timestamp))
    got = Counter((r.value, norm(r.timestamp)) for r in batch.unwrap_records(spark, odd).collect())
    assert got == expected


def test_one_parse_triage_agrees(spark, odd):
    from pyspark.sql import functions as F

    from brandlens.operators.decode import triage_decoded

    records = spark.read.parquet(f"{odd}/mention_records.parquet").where(F.col("topic") == "mentions")
    one = rows_of_spark(triage_decoded(records).distinct(), ["partition", "offset", "status", "raw"])
    assert one == rows_of_spark(batch.triage_mentions(spark, odd), ["partition", "offset", "status", "raw"])
