"""Topic-message jobs against plain-Python restatements of their rules."""

from __future__ import annotations

import collections
import datetime as dt
import json

from fleetpulse.operators.messages import missing_messages
from fleetpulse.plans import streams as stream_jobs
from fleetpulse.plans import topics as topic_jobs
from fleetpulse.schema import NARROW_ROUTES, READING_NAMES, READING_TYPES, TOPIC_FIELDS
from pyspark.sql import types as T
from tests import brute as B
from tests.compare import assert_same_rows


def _reason(value):
    if value is None or len(value) == 0:
        return "empty", []
    try:
        obj = json.loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return "not_json", []
    if not isinstance(obj, dict):
        return "not_object", []
    missing = [k for k in READING_NAMES if k not in obj]
    return ("missing_keys", missing) if missing else (None, [])


def test_decode_database_topic(spark, sf001):
    want = []
    for m in B.load(sf001, "topic_messages"):
        if m["topic"] != "database":
            continue
        d = B.decode(m["value"], READING_NAMES)
        want.append((m["partition"], m["offset"], d is not None,
                     *[(d or {}).get(n) for n in READING_NAMES]))
    assert_same_rows(topic_jobs.decode_database_topic(spark, sf001).collect(), want)


def test_database_topic_rejects(spark, sf001, odd):
    for folder in (sf001, odd):
        want = []
        for m in B.load(folder, "topic_messages"):
            if m["topic"] == "database":
                reason, missing = _reason(m["value"])
                if reason:
                    want.append((m["partition"], m["offset"], reason, tuple(missing)))
        assert_same_rows(topic_jobs.database_topic_rejects(spark, folder).collect(), want)


def test_route_round_trip(spark, sf001):
    """Routed messages decode back to the archived values, one per (row, topic)."""
    archive = {r["id"]: r for r in B.load(sf001, "telemetry_archive")}
    routed = topic_jobs.route_readings_to_topics(spark, sf001).collect()
    assert len(routed) == 4 * len(archive)
    seen = collections.Counter()
    for r in routed:
        obj = json.loads(bytes(r["value"]).decode("utf-8"))
        assert sorted(obj) == sorted(TOPIC_FIELDS[r["topic"]])
        src = archive[r["source_id"]]
        for k, v in obj.items():
            want = src[k]
            if isinstance(READING_TYPES[k], T.TimestampType):
                want = None if want is None else want.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
            if isinstance(READING_TYPES[k], T.FloatType) and v is not None:
                v = B.typed(v, READING_TYPES[k])
            assert v == want, (k, v, want)
        seen[r["topic"]] += 1
    assert set(seen.values()) == {len(archive)}


def test_fanout_round_trip(spark, sf001):
    rows = stream_jobs.fanout_database_topic(spark, sf001).collect()
    source = {(m["partition"], m["offset"]): B.decode(m["value"], READING_NAMES)
              for m in B.load(sf001, "topic_messages") if m["topic"] == "database"}
    objects = {k: v for k, v in source.items() if v is not None}
    assert len(rows) == 4 * len(objects)
    for r in rows:
        obj = json.loads(bytes(r["value"]).decode("utf-8"))
        src = objects[(r["source_partition"], r["source_offset"])]
        assert sorted(obj) == sorted(TOPIC_FIELDS[r["topic"]])
        for k, v in obj.items():
            want = src[k]
            if isinstance(want, dt.datetime):
                want = want.strftime("%Y-%m-%d %H:%M:%S")
            if isinstance(READING_TYPES[k], T.FloatType) and v is not None:
                v = B.typed(v, READING_TYPES[k])
            assert v == want, (k, v, want)


def _json_type_ok(v, dtype):
    if v is None:
        return True
    if isinstance(dtype, T.FloatType):
        return isinstance(v, (int, float)) and not isinstance(v, bool)
    if isinstance(dtype, T.IntegerType):
        return isinstance(v, (int, float)) and not isinstance(v, bool) and float(v).is_integer()
    if isinstance(dtype, T.TimestampType):
        return B.wire_time(v) is not None
    return isinstance(v, str)


def test_topic_validation_summary(spark, sf001, odd):
    for folder in (sf001, odd):
        acc = collections.defaultdict(lambda: [0] * 6)
        for m in B.load(folder, "topic_messages"):
            a = acc[m["topic"]]
            a[0] += 1
            v = m["value"]
            if v is None or len(v) == 0:
                a[1] += 1
                continue
            obj = B.parse_object(v)
            if obj is None:
                a[2] += 1
                continue
            fields = TOPIC_FIELDS[m["topic"]]
            missing = any(f not in obj for f in fields)
            bad_time = B.wire_time(obj.get("timestamp")) is None
            a[3] += missing
            a[4] += bad_time
            a[5] += (not missing and not bad_time and all(_json_type_ok(obj[f], READING_TYPES[f]) for f in fields))
        want = [(t, *a) for t, a in acc.items()]
        assert_same_rows(topic_jobs.topic_validation_summary(spark, folder).collect(), want)


def test_message_lateness(spark, sf001):
    acc = collections.defaultdict(list)
    for m in B.load(sf001, "topic_messages"):
        obj = B.parse_object(m["value"])
        ev = B.wire_time(obj.get("timestamp")) if obj else None
        if ev is None:
            continue
        broker = m["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        acc[(m["topic"], ev.replace(minute=0, second=0))].append((broker - ev).total_seconds())
    want = [(t, h, len(x), sum(1 for y in x if y > 5), max(x), sum(x) / len(x)) for (t, h), x in acc.items()]
    assert_same_rows(topic_jobs.message_lateness(spark, sf001).collect(), want)


def _messages(rows):
    """Kafka-shaped rows of the database topic from (partition, offset, value)."""
    import pyarrow as pa

    schema = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                        ("timestamp", pa.timestamp("us", tz="UTC")), ("timestamp_type", pa.int32()),
                        ("key", pa.binary()), ("value", pa.binary())])
    at = dt.datetime(2026, 3, 4)
    return pa.Table.from_pylist([{"topic": "database", "partition": p, "offset": o, "timestamp": at, "timestamp_type": 0,
                                  "key": None, "value": v} for p, o, v in rows], schema=schema)


def _archive_folder(sf, scratch):
    import os

    import pyarrow.parquet as pq

    folder = f"{scratch}/tables"
    os.makedirs(folder)
    pq.write_table(pq.read_table(f"{sf}/telemetry_archive.parquet"), f"{folder}/telemetry_archive.parquet")
    return folder


def test_only_one_standard_json_object_is_accepted(spark):
    """Deliberately malformed payloads, made up for the test."""
    from fleetpulse.operators import messages as M

    base = json.dumps({k: None for k in READING_NAMES})
    cases = {base: None, f"  {base} ": None, f"{base} x": "not_json", f"{base}{base}": "not_json",
             f"{base},{base}": "not_json", f"{base}]": "not_json", base.replace('"', "'"): "not_json",
             base.replace("null", '"a\tb"', 1): "not_json", "NaN": "not_json", "5": "not_object", "[1]": "not_object"}
    rows = [("database", 0, k, text.encode()) for k, text in enumerate(cases)]
    rows.append(("database", 0, len(rows), base.replace("null", '"?"', 1).encode().replace(b"?", b"\xff")))
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")
    got = {r["offset"]: r["reason"] for r in M.classify_readings(df).collect()}
    assert got == dict(enumerate([*cases.values(), "not_json"]))


def test_text_is_not_a_number(spark):
    from fleetpulse.operators import messages as M

    rows = [("database", 0, k, json.dumps({"speed": v}).encode()) for k, v in enumerate(["NaN", "Infinity", "12", 12.5])]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")
    assert [r["speed"] for r in M.decode_database_topic(df).orderBy("offset").collect()] == [None, None, None, 12.5]


def test_read_errors_are_not_taken_for_missing_data(spark, scratch):
    import os

    import pytest

    from fleetpulse.sources.tables import read_if_present

    assert read_if_present(spark, f"{scratch}/none") is None
    os.makedirs(f"{scratch}/broken")
    with open(f"{scratch}/broken/part-0.parquet", "w") as file:
        file.write("no parquet")
    with pytest.raises(Exception, match="(?i)footer|parquet"):
        read_if_present(spark, f"{scratch}/broken").count()


def test_missing_messages_close_every_hole(spark, sf001, odd):
    for folder in (sf001, odd):
        log = B.load(folder, "topic_messages")
        want = {}
        for topic in NARROW_ROUTES:
            values = lambda m: tuple((B.decode(m["value"], TOPIC_FIELDS[topic]) or {}).values())
            there = {values(m) for m in log if m["topic"] == topic}
            for m in sorted((m for m in log if m["topic"] == "database"), key=lambda m: (m["partition"], m["offset"])):
                if values(m) and values(m) not in there:
                    there.add(values(m))
                    want[topic, m["partition"], m["offset"]] = values(m)
        missing = topic_jobs.republish_missing_messages(spark, folder)
        got = missing.collect()
        assert {(r["topic"], r["partition"], r["offset"]): tuple(B.decode(r["value"], TOPIC_FIELDS[r["topic"]]).values()) for r in got} == want
        assert len(got) == len(want) > 0
        published = spark.read.parquet(f"{folder}/topic_messages.parquet").unionByName(missing, allowMissingColumns=True)
        assert missing_messages(published).count() == 0


def test_topic_log_is_written_unsorted_and_compressed(spark, scratch, monkeypatch):
    """Tasks write to all topics at once, and the session's own settings stay."""
    from fleetpulse.sources import topics
    setting, used = "spark.sql.maxConcurrentOutputFileWriters", []
    before = spark.conf.get(setting)
    messages = spark.range(100).selectExpr("concat('t', id % 4) AS topic", "id", "encode(string(id), 'utf-8') AS value")
    writer = type(messages.write)
    write = writer.parquet
    monkeypatch.setattr(writer, "parquet", lambda self, path: used.append(spark.conf.get(setting)) or write(self, path))
    topics.write_topic_log(messages, f"{scratch}/log")
    stored = spark.read.parquet(f"{scratch}/log")
    assert int(used[0]) >= 4 and spark.conf.get(setting) == before
    assert all(f.endswith(".zstd.parquet") for f in stored.inputFiles())
    assert stored.select(messages.columns).exceptAll(messages).isEmpty() and stored.count() == 100
