"""Live cooldown cache entries after each write."""

import datetime as dt

from brandlens.operators.cache import live_cache_entries

T0 = dt.datetime(2026, 1, 5, 10, 0, 0)


def _log(spark, rows):
    return spark.createDataFrame(
        [(k, v, T0 + dt.timedelta(seconds=s), ttl) for k, v, s, ttl in rows], "key string, value string, set_time timestamp, ttl_ms long"
    )


def test_keys_alive_after_each_write(spark):
    rows = [(str(i + 1), f"v{i}", 3 * i, 9000) for i in range(4)] + [("5", "x", 10, 9000)]
    got = {}
    for r in live_cache_entries(_log(spark, rows)).collect():
        got.setdefault((r.as_of - T0).total_seconds(), set()).add(r.key)
    assert got[10] == {"2", "3", "4", "5"}
    assert got[9] == {"2", "3", "4"}
    assert got[0] == {"1"}


def test_overwrite_never_expiring_and_ties(spark):
    rows = [("a", "1", 0, None), ("b", "1", 1, 1000), ("a", "2", 5, 1000), ("c", "x", 7, None), ("c", "y", 7, 5), ("c", "y", 7, 5)]
    got = {((r.as_of - T0).total_seconds(), r.key): (r.value, r.expires_at) for r in live_cache_entries(_log(spark, rows)).collect()}
    assert got[(1, "a")] == ("1", None)
    assert (5, "b") not in got
    assert got[(5, "a")] == ("2", T0 + dt.timedelta(seconds=6))
    assert (7, "a") not in got
    assert got[(7, "c")] == ("y", T0 + dt.timedelta(seconds=7, milliseconds=5))
