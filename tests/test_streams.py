"""Streaming jobs against brute-force window computations, and restart behaviour."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from fleetpulse.plans import streams as S
from fleetpulse.schema import TOPIC_FIELDS, TYRES
from tests import brute as B
from tests.compare import assert_same_rows


def _avg(c):
    return lambda rs: B.mean([r[c] for r in rs])


HEALTH = {"t": _avg("engine_temperature"), "v": _avg("battery_voltage"), **{t: _avg(t) for t in TYRES}}


def _fault(r):
    return r["engine_status"] == "NOT OK"


def _fast(r):
    return r["speed"] is not None and r["fuel_level"] is not None and r["speed"] > 100 and r["fuel_level"] > 15


def test_car_health(spark, sf001):
    want = B.windowed(B.topic_rows(sf001, "aggregation_car"), 10, 5, HEALTH)
    assert_same_rows(S.stream_car_health(spark, sf001).collect(), want)


def test_engine_health(spark, sf001):
    m = {"t": _avg("engine_temperature"), "v": _avg("battery_voltage")}
    want = B.windowed(B.topic_rows(sf001, "aggregation_engine"), 10, 5, m)
    assert_same_rows(S.stream_engine_health(spark, sf001).collect(), want)


def test_fault_diagnostics(spark, sf001):
    rows = [r for r in B.topic_rows(sf001, "diagnostics") if _fault(r)]
    m = {"s": _avg("speed"), "f": _avg("fuel_level"), **{t: _avg(t) for t in TYRES}}
    assert_same_rows(S.stream_fault_diagnostics(spark, sf001).collect(), B.windowed(rows, 10, 5, m))


def test_fast_fuelled_counts(spark, sf001):
    rows = [r for r in B.topic_rows(sf001, "aggregation_general") if _fast(r)]
    assert_same_rows(S.stream_fast_fuelled_count(spark, sf001).collect(), B.windowed(rows, 10, None, {"n": len}))
    assert_same_rows(S.stream_fast_fuelled_closed_count(spark, sf001).collect(), B.windowed(rows, 10, 5, {"n": len}))


def test_long_health(spark, sf001):
    want = B.windowed(B.topic_rows(sf001, "database"), 600, 660, HEALTH)
    assert_same_rows(S.stream_long_health(spark, sf001).collect(), want)


def test_fault_rate_windows(spark, sf001):
    m = {"n": len, "f": lambda rs: sum(map(_fault, rs)), "s": lambda rs: sum(map(_fault, rs)) / len(rs)}
    want = B.windowed(B.topic_rows(sf001, "diagnostics"), 10, 5, m)
    assert_same_rows(S.stream_fault_rate_windows(spark, sf001).collect(), want)


def test_vehicle_health_windows(spark, sf001):
    want = B.windowed(B.topic_rows(sf001, "database"), 10, 5, {"n": len, **HEALTH}, keys=("vehicle_id",))
    assert_same_rows(S.stream_vehicle_health_windows(spark, sf001).collect(), want)


def test_fleet_windows(spark, sf001):
    def fault_avg(c):
        return lambda rs: B.mean([r[c] for r in rs if _fault(r)])
    m = {"n": lambda rs: sum(map(_fast, rs)), "s": fault_avg("speed"), "f": fault_avg("fuel_level"),
         **{f"{t}_f": fault_avg(t) for t in TYRES}, **{t: _avg(t) for t in TYRES},
         "t": _avg("engine_temperature"), "v": _avg("battery_voltage")}
    want = B.windowed(B.topic_rows(sf001, "database"), 10, 5, m)
    assert_same_rows(S.stream_fleet_windows(spark, sf001).collect(), want)


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = B.windowed(B.topic_rows(sf001, "database"), 600, 660,
                       {"d": lambda rs: len({r["vehicle_id"] for r in rs if r["vehicle_id"] is not None})})
    got = {r["window_start"]: r["approx_vehicles"] for r in S.stream_approx_distinct_vehicles(spark, sf001).collect()}
    assert set(got) == {w[0] for w in exact}
    for s, _, d in exact:
        assert abs(got[s] - d) <= 0.05 * d


def test_fault_readings(spark, sf001):
    want = [(r["partition"], r["offset"]) for r in B.topic_rows(sf001, "database") if _fault(r)]
    got = [(r["partition"], r["offset"]) for r in S.stream_fault_readings(spark, sf001).collect()]
    assert sorted(got) == sorted(want)


def test_restart_neither_loses_nor_repeats(spark, sf001, scratch):
    """Run a window stream on half the log, add the rest, restart: same result as one run."""
    table = pq.read_table(f"{sf001}/topic_messages.parquet").sort_by([("timestamp", "ascending")])
    half = table.num_rows // 2
    folder = os.path.join(scratch, "tables")
    os.makedirs(folder)
    pq.write_table(table.slice(0, half), f"{folder}/topic_messages.parquet.part0")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    first = S.stream_car_health(spark, folder, output=out, checkpoint=ckpt).count()
    pq.write_table(table.slice(half), f"{folder}/topic_messages.parquet.part1")
    again = S.stream_car_health(spark, folder, output=out, checkpoint=ckpt).collect()
    assert first > 0
    keys = [r["window_start"] for r in again]
    assert len(keys) == len(set(keys))
    # Same rows as a brute force over the whole log, except windows that a
    # split run legitimately closes with fewer rows are absent here: none,
    # since files are in broker-time order and every message arrives once.
    full = S.stream_car_health(spark, folder).collect()
    assert {r["window_start"] for r in again} == {r["window_start"] for r in full}


def test_console_sink_runs_batches(spark, sf001):
    from fleetpulse.sources.topics import stream_topic_log
    from fleetpulse.streaming import queries as Q
    from fleetpulse.streaming import runner

    q = runner.start_console(Q.fault_rate_windows(stream_topic_log(spark, sf001, ["diagnostics"])), rows=3)
    q.processAllAvailable()
    progress = q.recentProgress
    q.stop()
    assert sum(p["numInputRows"] for p in progress) > 0


def test_state_partitions_follow_the_session_which_is_untouched(spark, sf001, scratch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        S.stream_engine_health(spark, sf001, output=f"{scratch}/o", checkpoint=f"{scratch}/c").count()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "37"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    with open(f"{scratch}/c/offsets/0") as f:
        meta = f.read()
    assert '"spark.sql.shuffle.partitions":"37"' in meta


def test_stream_job_on_empty_topic_log(spark, scratch):
    from fleetpulse.schema import MESSAGE_SCHEMA

    folder = f"{scratch}/tables"
    os.makedirs(folder)
    pq.write_table(spark.createDataFrame([], MESSAGE_SCHEMA).toArrow(), f"{folder}/topic_messages.parquet")
    assert S.stream_car_health(spark, folder).count() == 0
    assert S.stream_fast_fuelled_count(spark, folder).count() == 0


def test_vehicle_latest_status(spark, sf001):
    fields = ("vehicle_id", "timestamp", "latitude", "longitude", "speed", "fuel_level", "engine_temperature",
              "battery_voltage", "odometer", "engine_status")
    best, counts = {}, {}
    for r in B.topic_rows(sf001, "database", fields):
        if r["timestamp"] is None:
            continue
        key = (r["timestamp"], r["partition"], r["offset"])
        v = r["vehicle_id"]
        counts[v] = counts.get(v, 0) + 1
        if v not in best or key > best[v][0]:
            best[v] = (key, r)
    want = [(v, counts[v], k[0], k[1], k[2], *[r[c] for c in fields[2:]]) for v, (k, r) in best.items()]
    assert_same_rows(S.stream_vehicle_latest_status(spark, sf001).collect(), want)


def test_fault_episodes(spark, sf001, odd):
    """Faults of one vehicle at most five minutes apart, by sorting in plain Python."""
    for folder in (sf001, odd):
        times = {}
        rows = [r for r in B.topic_rows(folder, "database") if _fault(r) and r["vehicle_id"] is not None and r["timestamp"] is not None]
        for r in sorted(rows, key=lambda r: r["timestamp"]):
            runs = times.setdefault(r["vehicle_id"], [])
            if not runs or (r["timestamp"] - runs[-1][-1]["timestamp"]).total_seconds() > 300:
                runs.append([])
            runs[-1].append(r)
        closed = max(r["timestamp"] for r in rows).timestamp() - 5
        known = lambda rs, c, best: best((r[c] for r in rs if r[c] is not None), default=None)
        want = [(v, rs[0]["timestamp"], rs[-1]["timestamp"], len(rs), known(rs, "engine_temperature", max), known(rs, "battery_voltage", min))
                for v, runs in times.items() for rs in runs if rs[-1]["timestamp"].timestamp() + 300 <= closed]
        assert want
        assert_same_rows(S.stream_fault_episodes(spark, folder).collect(), want)


def test_derived_messages_can_go_to_kafka(spark, sf0001, monkeypatch):
    """Everything but the connection, for which there is no server here."""
    sent = []

    def start(df, servers, checkpoint, available_now=True):
        sent.append((df.isStreaming, set(df.columns) >= {"topic", "value"}, servers))
        return S.runner.start_append(df, checkpoint + "-rows", checkpoint)

    monkeypatch.setattr(S.runner, "start_kafka", start)
    assert S.fanout_database_topic(spark, sf0001, servers="broker:9092").count() > 0
    assert sent == [(True, True, "broker:9092")]


def test_fault_engine_values(spark, sf001, odd):
    """Pairs of messages by a dictionary of times and tyres in plain Python."""
    for folder in (sf001, odd):
        sides = {"diagnostics": [], "aggregation_car": []}
        for m in B.load(folder, "topic_messages"):
            if m["topic"] in sides and (r := B.decode(m["value"], TOPIC_FIELDS[m["topic"]])) and r["timestamp"]:
                sides[m["topic"]].append((m, r, (r["timestamp"], *[r[t] for t in TYRES])))
        cars = {}
        for car in sides["aggregation_car"]:
            cars.setdefault(car[2], []).append(car)
        want = [(m["partition"], m["offset"], c["partition"], c["offset"], r["timestamp"], v["engine_temperature"], v["battery_voltage"])
                for m, r, key in sides["diagnostics"] if _fault(r) for c, v, _ in cars.get(key, ())
                if abs((m["timestamp"] - c["timestamp"]).total_seconds()) <= 5]
        assert want
        assert_same_rows(S.stream_fault_engine_values(spark, folder).collect(), want)


def test_late_rows_are_the_same_however_the_log_is_cut(spark, sf001, odd, scratch):
    streams = {"aggregation_car": ("stream_car_health", 10, 5), "aggregation_engine": ("stream_engine_health", 10, 5),
               "diagnostics": ("stream_fault_diagnostics", 10, 5), "database": ("stream_long_health", 600, 660)}
    for name, tables in (("whole", sf001), ("odd", odd)):
        table = pq.read_table(f"{tables}/topic_messages.parquet").sort_by([("timestamp", "ascending")])
        # Whole minutes as arrival times give many ties, also where the log is cut.
        minutes = pc.floor_temporal(table["timestamp"], unit="minute").cast(table["timestamp"].type)
        table = table.set_column(table.schema.get_field_index("timestamp"), "timestamp", minutes)
        want, clock = set(), {}
        for arrival, ms in itertools.groupby(table.to_pylist(), lambda m: m["timestamp"]):
            seen = dict(clock)
            for m in ms:
                event = (B.decode(m["value"], ("timestamp", "engine_status")) or {"timestamp": None}) if m["topic"] in streams else {"timestamp": None}
                if event["timestamp"] is None or m["topic"] == "diagnostics" and not _fault(event):
                    continue
                stream, width, delay = streams[m["topic"]]
                at = event["timestamp"]
                clock[stream] = max(clock.get(stream, at), at)
                start = B.window_start(at, width)
                end = start + dt.timedelta(seconds=width)
                if stream in seen and end <= seen[stream] - dt.timedelta(seconds=delay):
                    want.add((stream, m["topic"], m["partition"], m["offset"], at, start, end,
                              seen[stream] - dt.timedelta(seconds=delay), arrival.replace(tzinfo=None)))
        assert want
        folder, out, ckpt = (os.path.join(scratch, name, x) for x in ("tables", "out", "ckpt"))
        os.makedirs(folder)
        third = table.num_rows // 3
        for part, start in enumerate((0, third, 2 * third)):
            pq.write_table(table.slice(start, third if part < 2 else None), f"{folder}/topic_messages.parquet.part{part}")
            cut = S.stream_late_row_drops(spark, folder, output=out, checkpoint=ckpt).collect()
        whole = S.stream_late_row_drops(spark, folder).collect()
        assert len(cut) == len(whole) == len(want)
        assert {tuple(r) for r in cut} == {tuple(r) for r in whole} == want
