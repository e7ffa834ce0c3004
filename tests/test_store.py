"""The sentiment store: cells to rows, versions, audits, row keys."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from brandlens.functions.timefmt import row_key
from brandlens.operators import store
from brandlens.plans import batch
from tests import reference as ref
from tests.helpers import diff, rows_of_pandas, rows_of_spark

T = dt.datetime(2026, 1, 5, 10, 0, 0, 123000)


def _cells(spark, rows):
    return spark.createDataFrame(
        [(k, "companyInfo", q, v, t) for k, q, v, t in rows], "row_key string, family string, qualifier string, value binary, cell_time timestamp"
    )


def test_row_key_format(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 10, 0, 0),), (dt.datetime(2024, 1, 1, 10, 0, 0, 123000),)], "t timestamp")
    assert [r[0] for r in df.select(row_key(F.col("t"))).collect()] == ["row-2024-01-01T10:00:00", "row-2024-01-01T10:00:00.123000"]


def test_scan_rules(spark):
    later = T + dt.timedelta(seconds=5)
    # Made-up cells: a full row, a newer label version, a seeded row without
    # time and tweet, a null marker, bad bytes and an unreadable time.
    cells = _cells(
        spark,
        [
            ("a", "company", b"Acme ", T), ("a", "sentiment", b"Positive sentiment", T), ("a", "sentiment", b"Negative sentiment", later),
            ("a", "tweet", b"nice", T), ("a", "time", b"2026-01-05 10:00:00.123000+00:00", T),
            ("b", "company", b"Acme", T), ("b", "sentiment", b"NEUTRAL", T),
            ("c", "company", b"None", T), ("c", "sentiment", b"meh", later), ("c", "tweet", b"caf\xc3\xa9 \xff", T), ("c", "time", b"yesterday", later),
        ],
    )
    rows = {r.row_key: r for r in store.scan_sentiment_store(cells).collect()}
    assert (rows["a"].company, rows["a"].sentiment, rows["a"].tweet, rows["a"].event_time) == ("Acme ", "negative", "nice", T)
    assert (rows["b"].sentiment, rows["b"].tweet, rows["b"].event_time) == ("neutral", None, T)
    assert (rows["c"].company, rows["c"].sentiment, rows["c"].tweet, rows["c"].event_time) == (None, None, "café �", T)
    problems = {r.row_key: list(r.problems) for r in store.store_row_quarantine(cells).collect()}
    assert "a" not in problems
    assert problems["b"] == ["missing_time", "missing_tweet"]
    assert problems["c"] == ["bad_time", "bad_utf8_tweet", "none_company", "unknown_label"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scan_matches_python(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    expected = ref.store_rows(tables)
    cols = ["row_key", "company", "sentiment", "tweet", "event_time"]
    got = rows_of_spark(batch.scan_sentiment_store(spark, tables), cols)
    exp = rows_of_pandas(expected, cols)
    assert got == exp, diff(got, exp)


def test_rows_to_cells_round_trip(spark, odd):
    rows = batch.scan_sentiment_store(spark, odd).where(F.col("event_time").isNotNull())
    cells = store.rows_to_cells(rows).select(
        "row_key", F.lit("companyInfo").alias("family"), "qualifier", F.encode("value", "UTF-8").alias("value"), "cell_time"
    )
    back = store.scan_sentiment_store(cells)
    assert rows_of_spark(back) == rows_of_spark(rows.select(*back.columns))


def test_label_vocabulary_and_stored_times(spark, odd):
    vocab = {r.raw_label: (r.label, r.rows) for r in batch.store_label_vocabulary(spark, odd).collect()}
    assert vocab.get("Positive sentiment", ("positive",))[0] == "positive"
    assert all(label in (None, "negative", "neutral", "positive") for label, _ in vocab.values())
    times = batch.parse_stored_time(spark, odd).collect()
    for r in times:
        assert r.parsed == ref.parse_time(r.time_text)


def test_collisions_match_python(spark, medium):
    mentions = ref.decoded_mentions(medium)
    valid = mentions[mentions.status == "ok"].copy()
    valid["row_key"] = valid.event_time.map(lambda t: "row-" + t.strftime("%Y-%m-%dT%H:%M:%S") + (f".{t.microsecond:06d}" if t.microsecond else ""))
    groups = valid.groupby("row_key")
    expected = {}
    for key, g in groups:
        if len(g) < 2:
            continue
        last = g.sort_values(["event_time", "partition", "offset"]).iloc[-1]
        expected[key] = (len(g), int(last.partition), int(last.offset), len(g) - 1, g.company.nunique())
    got = {r.row_key: (r.mentions, r.kept_partition, r.kept_offset, r.lost, r.companies) for r in batch.row_key_collisions(spark, medium).collect()}
    assert got == expected


def test_latest_per_key_last_write_wins(spark):
    df = spark.createDataFrame([("k", 1, "old"), ("k", 2, "new"), ("j", 5, "only")], "key string, version int, value string")
    got = {r.key: (r.version, r.value) for r in store.latest_per_key(df, ["key"], ["version"]).collect()}
    assert got == {"k": (2, "new"), "j": (5, "only")}
