"""Jobs run again after their input changed leave nothing of the earlier run behind."""

import datetime as dt
import json
import os

import pytest

from brandlens.plans import batch
from brandlens.session import run_dir
from brandlens.sinks.tables import read_batch, replace_batch, write_batch
from brandlens.sources.topics import MENTION_TOPIC, RECORD_SCHEMA

SIGNUPS = "submitted_at timestamp, name string, mobile string, email string"


@pytest.fixture
def tables(tmp_path, odd):
    """A folder of tables in which single ones can be replaced."""
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in os.listdir(odd):
        os.symlink(os.path.join(odd, name), folder / name)

    def put(name, df):
        place = folder / f"{name}.parquet"
        if place.is_symlink():
            place.unlink()
        df.write.mode("overwrite").parquet(str(place))

    return str(folder), put


def mentions(spark, days):
    # Made-up mentions, one for each day after the report instant's eve.
    start = dt.datetime(2026, 2, 16, 1)
    value = bytearray(json.dumps({"tweet": "good", "company": "Acme"}).encode())
    return spark.createDataFrame([(None, value, MENTION_TOPIC, 0, d, start - dt.timedelta(days=d), 0) for d in days], RECORD_SCHEMA)


def test_history_holds_only_the_rows_of_the_last_run(spark, tables):
    folder, put = tables
    for days in ([0, 1, 2], [1], [], [0, 2]):
        put("mention_records", mentions(spark, days))
        assert sorted(r.offset for r in batch.write_sentiment_store(spark, folder).collect()) == days


def test_report_from_history_follows_new_mentions(spark, tables):
    folder, put = tables
    for days, hours in (([0, 1], 1), ([1, 2], 0), ([0], 1)):
        put("mention_records", mentions(spark, days))
        assert batch.history_hourly_report(spark, folder).count() == hours


def test_outboxes_are_empty_without_alerts(spark, tables):
    folder, put = tables
    assert batch.alert_report_delivery(spark, folder).count() > 0
    put("alert_records", spark.createDataFrame([], RECORD_SCHEMA))
    assert batch.alert_report_delivery(spark, folder).count() == 0


def test_customers_keep_their_ids(spark, tables):
    folder, put = tables
    # Made-up customers.
    first, second = (spark.createDataFrame([(dt.datetime(2026, 1, day), name, "1", "a@example.com") for name in names], SIGNUPS) for day, names in ((5, "ab"), (6, "cd")))

    def registered(signups):
        put("signups", signups)
        return {r.name: (r.id, r.is_new) for r in batch.customer_registration(spark, folder).collect() if r.mobile == "1" and r.name in tuple("abcd")}

    before = registered(first)
    both = registered(second)
    again = registered(first)
    assert {n: i for n, (i, _) in before.items()} == {n: both[n][0] for n in "ab"}
    assert {n: i for n, (i, _) in again.items()} == {n: i for n, (i, _) in both.items()}
    assert [n for n, (_, new) in sorted(again.items()) if new] == ["a", "b"]


def test_other_batches_stay(spark):
    path = run_dir(spark, "replace-test")
    rows = spark.createDataFrame([("x y:1", 1), ("b", 2)], "place string, n int")
    for name in ("one", "two"):
        write_batch(rows, path, name, partition_by=("place",))
    replace_batch(rows.where("n = 2"), path, "one", partition_by=("place",))
    assert [r.n for r in read_batch(rows, path, "one").collect()] == [2]
    replace_batch(rows.where("false"), path, "one", partition_by=("place",))
    assert read_batch(rows, path, "one").count() == 0 and read_batch(rows, path, "two").count() == 2
