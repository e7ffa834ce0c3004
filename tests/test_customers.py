"""Registry lookups, signup checks and registration."""

import datetime as dt

from pyspark.sql import functions as F

from brandlens.operators import customers
from brandlens.plans import batch

# Made-up registry rows and signups; names and addresses are invented.
REGISTRY = [(1, "acme", "0000000001", "owner1@example.com"), (2, "acme", "0000000002", "press2@example.com"), (3, "Beta ", None, None)]


def _registry(spark):
    return spark.createDataFrame(REGISTRY, "id long, name string, mobile string, email string")


def test_recipients_exact_names_and_highest_id(spark):
    alerts = spark.createDataFrame([(0, 1, "acme"), (0, 2, "Acme"), (0, 3, "Beta ")], "partition int, offset long, company string")
    got = {r.offset: (r.subscriber_id, r.recipient) for r in customers.attach_recipient(alerts, _registry(spark)).collect()}
    assert got == {1: (2, "press2@example.com"), 2: (None, None), 3: (3, None)}


def test_signup_limits_and_order(spark):
    now = dt.datetime(2026, 1, 5)
    rows = [
        (now, "a" * 100, "1", "e"),
        (now, "a" * 101, "1", "e"),
        (now, "", "1" * 30, "e"),
        (now, "n", None, "e"),
        (now, "n", "1" * 21, "e" * 101),
        (now, " ", " ", " "),
    ]
    df = spark.createDataFrame(rows, "submitted_at timestamp, name string, mobile string, email string")
    got = [r.reject_reason for r in customers.validate_signups(df).collect()]
    assert got == [None, "name_too_long", "missing_name", "missing_mobile", "mobile_too_long", None]


def test_registration_appends_with_new_ids(spark, odd):
    out = batch.customer_registration(spark, odd)
    subs = batch.load_subscriber_registry(spark, odd)
    accepted = batch.validate_signups(spark, odd).where(F.col("reject_reason").isNull())
    new = out.where("is_new")
    assert out.where("not is_new").count() == subs.count()
    assert new.count() == accepted.count()
    top = subs.agg(F.max("id")).collect()[0][0]
    ids = [r.id for r in new.collect()]
    assert len(set(ids)) == len(ids) and min(ids) > top and None not in ids
    assert sorted(ids) == list(range(top + 1, top + 1 + len(ids)))
    total = out.count()
    again = batch.customer_registration(spark, odd)
    assert again.count() == total


def test_duplicate_and_unregistered(spark):
    reg = spark.createDataFrame(REGISTRY + [(4, " BETA", "1", "x@example.com")], "id long, name string, mobile string, email string")
    dup = {r.name_key: (r.registrations, list(r.ids), r.spellings) for r in customers.duplicate_registrations(reg).collect()}
    assert dup == {"acme": (2, [1, 2], 1), "beta": (2, [3, 4], 2)}
    alerts = spark.createDataFrame([(0, 1, "ACME"), (0, 2, "ACME"), (0, 3, "gamma"), (0, 4, "acme")], "partition int, offset long, company string")
    got = {r.company: (r.alerts, r.near_match) for r in customers.unregistered_alert_companies(alerts, reg).collect()}
    assert got == {"ACME": (2, True), "gamma": (1, False)}
