"""The live pipeline from its first short batch to published alerts; all mentions are made up."""

import datetime as dt
import json
import os

import pytest

from brandlens.functions.labels import canonical_label
from brandlens.functions.text import is_json_text
from brandlens.operators.decode import decode_mentions, parse_alert_records
from brandlens.plans import streaming
from brandlens.plans.common import output_path
from brandlens.session import run_dir
from brandlens.sinks.tables import read_if_written
from brandlens.sources.topics import MENTION_TOPIC, RECORD_SCHEMA, dump_stream_source, read_topic
from brandlens.operators.sentiment import Lexicon
from brandlens.streaming import pipelines
from brandlens.streaming.pipelines import LivePipeline, label_stream, read_appended, subscribe

START = dt.datetime(2026, 1, 5, 10)


def mentions(spark, seconds, first=0, company="Acme"):
    value = bytearray(json.dumps({"tweet": "good", "company": company}).encode())
    rows = [(None, value, MENTION_TOPIC, 0, first + i, START + dt.timedelta(seconds=s), 0) for i, s in enumerate(seconds)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_short_first_batch_then_flush_then_more(spark):
    live = LivePipeline(run_dir(spark, "live-test"))
    live.process(mentions(spark, [0, 5, 20, 40]), 0)
    assert live.alerts(spark).count() == 0
    live.flush(spark)
    assert sorted(r.offset for r in live.alerts(spark).collect()) == [0, 2, 3]
    live.process(mentions(spark, [5 * 86400, 10 * 86400], first=10), 1)
    live.flush(spark)
    assert sorted(r.offset for r in live.alerts(spark).collect()) == [0, 2, 3, 10, 11]

    published = parse_alert_records(spark.read.parquet(live.path("topics") + "/notification")).collect()
    assert len({(r.partition, r.offset) for r in published}) == 5
    assert {r.company for r in published} == {"Acme"}


def test_the_end_of_the_input_decides_only_pending_mentions(spark, monkeypatch):
    live = LivePipeline(run_dir(spark, "pending-test"))
    live.process(mentions(spark, [0, 5, 20, 10 * 86400, 10 * 86400 + 5]), 0)
    decided, throttle = [], pipelines.cooldown_ops.throttle_alerts

    def counted(found, *args):
        decided.append(found.where("partition >= 0").count())
        return throttle(found, *args)

    monkeypatch.setattr(pipelines.cooldown_ops, "throttle_alerts", counted)
    live.flush(spark)
    assert decided == [2]
    assert sorted(r.offset for r in live.alerts(spark).collect()) == [0, 2, 3]
    assert [(r.company, r.alerts) for r in live._state_before(spark, 1).collect()] == [("Acme", 3)]


def test_prompt_alerts_come_with_their_batch(spark):
    live = LivePipeline(run_dir(spark, "prompt-test"), prompt=True)
    live.process(mentions(spark, [0, 5, 20]), 0)
    assert sorted(r.offset for r in live.alerts(spark).collect()) == [0, 2]
    # Redelivered, late but clear of all alerts, within the cooldown, and after it.
    live.process(mentions(spark, [20, 10, 25, 40], first=2), 1)
    live.flush(spark)
    assert sorted(r.offset for r in live.alerts(spark).collect()) == [0, 2, 3, 5]
    # Late and less than the cooldown before an alert, then exactly the cooldown after one.
    live.process(mentions(spark, [32, 49], first=6), 2)
    assert sorted(r.offset for r in live.alerts(spark).collect()) == [0, 2, 3, 5, 7]


def test_batches_write_only_changed_states(spark, monkeypatch):
    monkeypatch.setattr(pipelines, "COMPACT_EVERY", 3)
    live = LivePipeline(run_dir(spark, "state-test"), prompt=True)
    for batch, company in enumerate(["Acme", "Beta", "Acme", "Beta", "Acme"]):
        live.process(mentions(spark, [100 * batch, 100 * batch + 1], first=10 * batch, company=company), batch)
    states = {}
    for r in spark.read.parquet(live.path("state")).collect():
        states.setdefault(r.batch_id, {})[r.company] = r.alerts
    assert states == {0: {"Acme": 1}, 1: {"Beta": 1}, 2: {"Acme": 1}, 3: {"Acme": 2, "Beta": 2}, 4: {"Acme": 1}}
    assert {r.company: r.alerts for r in live._state_before(spark, 5).collect()} == {"Acme": 3, "Beta": 2}
    assert live.alerts(spark).count() == 5


def test_the_next_run_reads_only_new_records(spark, tmp_path, odd):
    for name in ("lexicon", "subscribers", "store_cells"):
        os.symlink(f"{odd}/{name}.parquet", tmp_path / f"{name}.parquet")
    for n, seconds in enumerate(([0, 1, 20], [40, 41])):
        for table in ("mention_records", "alert_records"):
            mentions(spark, seconds, first=10 * n).coalesce(1).write.mode("append").parquet(str(tmp_path / f"{table}.parquet"))
        assert streaming.label_mention_stream(spark, str(tmp_path)).count() == 3 + 2 * n
        assert streaming.live_mention_labelling(spark, str(tmp_path)).where("alerted").count() == 2 + n
        assert streaming.streaming_report_outbox(spark, str(tmp_path)).count() == 3 + 2 * n
    written = spark.read.parquet(output_path(spark, str(tmp_path), "streams/label_mention_stream") + "/out")
    assert sorted((r.batch_id, r.offset) for r in written.collect()) == [(0, 0), (0, 1), (0, 2), (1, 10), (1, 11)]


@pytest.mark.parametrize("labelled", [False, True])
def test_late_records_and_copies_in_later_batches(spark, tmp_path, odd, labelled):
    (tmp_path / "in").mkdir()
    stream = read_topic(spark, MENTION_TOPIC, str(tmp_path / "in"), fmt="parquet")
    lexicon = Lexicon.from_table(spark.read.parquet(f"{odd}/lexicon.parquet"))
    late = -30 * 86400
    for batch in (mentions(spark, [0, 1, 2]), mentions(spark, [2, late, late], first=2)):
        batch.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        places = str(tmp_path / "out"), str(tmp_path / "cp")
        (label_stream(stream, lexicon, *places) if labelled else subscribe(stream, *places)).awaitTermination()
    rows = read_appended(spark, str(tmp_path / "out")).collect()
    assert sorted(r.offset for r in rows) == [0, 1, 2, 3, 4]
    assert not labelled or {r.sentiment for r in rows} == {"positive"}


def test_read_errors_are_not_empty_tables(spark, tmp_path):
    assert read_if_written(spark, str(tmp_path / "missing")) is None
    (tmp_path / "broken.parquet").write_text("not a table")  # deliberately corrupted
    with pytest.raises(Exception):
        read_if_written(spark, str(tmp_path / "broken.parquet"))


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_files_and_folders(spark, tmp_path, parts):
    folder = tmp_path / "tables"
    target = folder / "mention_records.parquet"
    mentions(spark, range(9)).repartition(parts).write.parquet(str(target if parts > 1 else tmp_path / "one"))
    if parts == 1:
        folder.mkdir()
        next((tmp_path / "one").glob("part-*")).rename(target)
    stream = read_topic(spark, MENTION_TOPIC, dump_stream_source(str(folder), "mention_records"), fmt="parquet")
    query = stream.writeStream.format("parquet").option("path", str(tmp_path / "out")).option("checkpointLocation", str(tmp_path / "cp")).trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 9


def test_trailing_json_and_labels_with_a_line_break(spark):
    texts = ["42 7", '"a" "b"', "[1] [2]", "1,2", "", '{"a":1} {"b":2}', "42", ' {"a":{"b":1}} ', "[1,2]", "null"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.ok for r in df.select("i", is_json_text(df.t).alias("ok")).orderBy("i").collect()] == [False] * 6 + [True] * 4
    two = bytearray(b'{"tweet":"a","company":"b"} {"x":1}')
    row = decode_mentions(spark.createDataFrame([(None, two, MENTION_TOPIC, 0, 0, START, 0)], RECORD_SCHEMA)).collect()[0]
    assert row.tweet is None and row.company is None
    labels = spark.createDataFrame([("positive\n",), ("Positive sentiment",)], "t string")
    assert [r[0] for r in labels.select(canonical_label(labels.t)).collect()] == [None, "positive"]
