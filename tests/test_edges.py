"""Edge cases on small hand-built inputs, and quality laws of the approximate jobs."""

from __future__ import annotations

import bisect
import datetime as dt
import hmac
import json
import math

from pyspark.sql import functions as F

from fleetpulse.functions import json_codec as J
from fleetpulse.operators import messages as M
from fleetpulse.plans import reports as report_jobs
from fleetpulse.schema import ARCHIVE_SCHEMA, MESSAGE_SCHEMA, READING_NAMES
from tests import brute as B

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def reading(i, **kw):
    # A made-up reading for the tests: owner and licence number are invented.
    base = dict(id=i, vehicle_id="0001", latitude="1.0", longitude="2.0", speed=50.0, fuel_level=20.0,
                engine_temperature=60.0, odometer=10, engine_status="OK", battery_voltage=12.0, front_left=30,
                front_right=30, rear_left=30, rear_right=30, owner_name="Test Owner", driving_license_number="12345678",
                timestamp=T0 + dt.timedelta(seconds=i))
    base.update(kw)
    return tuple(base[f.name] for f in ARCHIVE_SCHEMA.fields)


def _messages(spark, values):
    rows = [("database", 0, i, T0, 0, None, None if v is None else v.encode("utf-8")) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_decoding_rules(spark):
    # Made-up payloads; several are deliberately broken (truncated JSON, wrong types, other time shapes).
    full = {n: None for n in READING_NAMES}
    good = dict(full, vehicle_id=417, speed="a", odometer=3.5, front_left=30, timestamp="2026-03-04 09:58:42",
                firmware="x")
    values = [json.dumps(good), '{"speed": 1', "[1, 2]", "", None, "{}",
              json.dumps(dict(full, timestamp="2026-03-04T09:58:42Z")), json.dumps(dict(full, timestamp=1772582400))]
    out = M.decode_database_topic(_messages(spark, values)).orderBy("offset").collect()
    first = out[0]
    assert first["is_object"] and first["vehicle_id"] == "417" and first["speed"] is None
    assert first["odometer"] is None and first["front_left"] == 30
    assert first["timestamp"] == dt.datetime(2026, 3, 4, 9, 58, 42)
    assert [r["is_object"] for r in out] == [True, False, False, False, False, True, True, True]
    assert out[6]["timestamp"] is None and out[7]["timestamp"] is None


def test_reject_reasons(spark):
    # Made-up payloads, deliberately empty, truncated, non-object or lacking keys.
    full = {n: 1 for n in READING_NAMES}
    lacking = {k: v for k, v in full.items() if k not in ("speed", "owner_name")}
    values = [None, "", '{"a": ', "42", "null", json.dumps(lacking), json.dumps(dict(full, speed=None))]
    got = {r["offset"]: (r["reason"], r["missing"]) for r in M.database_topic_rejects(_messages(spark, values)).collect()}
    assert got == {0: ("empty", []), 1: ("empty", []), 2: ("not_json", []), 3: ("not_object", []),
                   4: ("not_object", []), 5: ("missing_keys", ["speed", "owner_name"])}


# Seconds of the nine slice lines of a published run, and the summary it printed.
GOLDEN_SECONDS = (2.535634756088257, 0.9685139656066895, 0.8464081287384033, 0.7399551868438721,
                  0.6435153484344482, 0.6896417140960693, 0.6254079341888428, 0.5290095806121826,
                  0.6171917915344238)


def test_quantiles_rank_law(spark, sf001):
    got = report_jobs.approx_speed_quantiles_hourly(spark, sf001).collect()
    speeds = {}
    for r in B.load(sf001, "telemetry_archive"):
        if r["timestamp"] is not None and r["speed"] is not None:
            h = r["timestamp"].replace(minute=0, second=0, tzinfo=None)
            speeds.setdefault(h, []).append(float(r["speed"]))
    assert len(got) == len(speeds)
    for row in got:
        xs = sorted(speeds[row["hour"]])
        n = len(xs)
        assert row["readings"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[name]
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            # Small hours may admit no rank within 0.01; then the closest rank is required.
            best = min(abs(r / n - q) for r in range(1, n + 1))
            assert ranks and min(abs(r / n - q) for r in range(ranks[0], ranks[-1] + 1)) <= max(0.01, best) + 1e-9


def test_distinct_daily_within_five_percent(spark, sf001):
    exact = {}
    for r in B.load(sf001, "telemetry_archive"):
        if r["timestamp"] is not None:
            exact.setdefault(r["timestamp"].date(), set()).add(r["vehicle_id"])
    for row in report_jobs.approx_distinct_vehicles_daily(spark, sf001).collect():
        d = len(exact[row["day"]] - {None})
        assert abs(row["approx_vehicles"] - d) <= 0.05 * d


def test_decimals_widen_at_any_depth(spark):
    from fleetpulse.functions.records import decimals_to_double
    df = spark.sql("SELECT CAST(1.25 AS DECIMAL(10,2)) AS a, named_struct('b', array(CAST(2.5 AS DECIMAL(10,2)))) AS s, "
                   "'x' AS c")
    out = decimals_to_double(df)
    assert out.schema.simpleString() == "struct<a:double,s:struct<b:array<double>>,c:string>"
    assert out.first()["s"]["b"] == [2.5]


def test_stamp_is_whole_seconds_and_shared_by_routes(spark):
    from fleetpulse.functions.records import stamp_event_time
    df = spark.createDataFrame([reading(1)], ARCHIVE_SCHEMA)
    stamped = stamp_event_time(df, F.lit(dt.datetime(2026, 3, 4, 9, 58, 42, 750000)))
    assert stamped.first()["timestamp"] == dt.datetime(2026, 3, 4, 9, 58, 42)
    routed = M.route_readings(stamped).collect()
    assert {json.loads(bytes(r["value"]))["timestamp"] for r in routed} == {"2026-03-04 09:58:42"}


def _plan(df) -> str:
    """The executed plan; with adaptive execution, only its final section."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_id_gaps_across_bucket_edges(spark, sf001):
    from fleetpulse.operators.audits import id_gaps
    ids = sorted(r["id"] for r in B.load(sf001, "telemetry_archive"))
    want = [(a, b, b - a - 1) for a, b in zip(ids, ids[1:]) if b - a > 1]
    archive = spark.read.parquet(f"{sf001}/telemetry_archive.parquet")
    for bucket in (3, 64, 1 << 20):
        assert sorted(map(tuple, id_gaps(archive, bucket).collect())) == want
    hand = spark.createDataFrame([(i,) for i in (1, 2, 9, 10, 11, 30, 31, 64, 65, 66)], "id bigint")
    assert sorted(map(tuple, id_gaps(hand, 8).collect())) == [(2, 9, 6), (11, 30, 18), (31, 64, 32)]


def test_work_folder_follows_session_settings(spark):
    from fleetpulse.session import shared_dir
    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_duplicate_members_match_the_audit(spark, odd):
    from fleetpulse.operators.audits import duplicate_reading_members, duplicate_readings
    archive = spark.read.parquet(f"{odd}/telemetry_archive.parquet")
    audit = {(r["first_id"], i) for r in duplicate_readings(archive).collect() for i in r["ids"]}
    members = {(r["first_id"], r["id"]) for r in duplicate_reading_members(archive).collect()}
    assert audit and members == audit


def test_daily_distance_independent_of_span(spark, sf001):
    from fleetpulse.operators.mileage import VEHICLE_DAILY_DISTANCE_SQL, vehicle_daily_distance
    from tests.compare import assert_same_rows, duck
    archive = spark.read.parquet(f"{sf001}/telemetry_archive.parquet")
    want = duck(sf001, VEHICLE_DAILY_DISTANCE_SQL)
    for span in (7, 5000, 10**6):
        assert_same_rows(vehicle_daily_distance(archive, span).collect(), want)


def test_daily_distance_with_one_dominant_vehicle(spark):
    from fleetpulse.operators.mileage import vehicle_daily_distance
    # Made-up readings: vehicle 0000 holds most rows, rolls over at 100,000 and has one glitch.
    odos = [99_985, 99_990, 99_995, 99_998, 3, 10, 9, 5000, 12]
    rows = [reading(i + 1, vehicle_id="0000", odometer=o) for i, o in enumerate(odos)]
    rows += [reading(100 + i, vehicle_id="0001", odometer=50 + i) for i in range(3)]
    df = spark.createDataFrame(rows, ARCHIVE_SCHEMA)
    for span in (1, 3, 3600):
        got = {r["vehicle_id"]: (r["readings"], r["distance"], r["ignored_steps"]) for r in vehicle_daily_distance(df, span).collect()}
        # 0000: 5+5+3, wrap 99,998 -> 3 (5), +7, -1 ignored, jump 4,990 ignored, 12 after 5000 ignored.
        assert got == {"0000": (9, 13 + 5 + 7, 3), "0001": (3, 2, 0)}


def test_daily_distance_plan_scans_once_and_shuffles_readings_once(spark, sf001):
    from fleetpulse.operators.mileage import vehicle_daily_distance
    df = vehicle_daily_distance(spark.read.parquet(f"{sf001}/telemetry_archive.parquet"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    # One shuffle of readings by vehicle and span, one of spans by vehicle.
    assert plan.count("FileScan") == 1 and plan.count("Exchange hashpartitioning") == 2


def test_vehicles_between_dates_within_five_percent(spark, sf001):
    rows = [r for r in B.load(sf001, "telemetry_archive") if r["timestamp"] is not None]
    days = sorted({r["timestamp"].date() for r in rows})
    got = {(r["from_day"], r["to_day"]): r for r in report_jobs.vehicles_between_dates(spark, sf001).collect()}
    assert set(got) == {(a, b) for a in days for b in days if a <= b}
    for (a, b), r in got.items():
        held = [x for x in rows if a <= x["timestamp"].date() <= b]
        exact = len({x["vehicle_id"] for x in held} - {None})
        assert r["readings"] == len(held) and abs(r["approx_vehicles"] - exact) <= 0.05 * exact


def test_reports_take_any_archive(spark, sf0001):
    """Such as a table read over JDBC, in place of the folder of tables."""
    archive = spark.read.parquet(f"{sf0001}/telemetry_archive.parquet")
    for job in (report_jobs.row_count, report_jobs.fleet_report, report_jobs.sliced_fleet_report, report_jobs.vehicle_trips):
        assert sorted(map(str, job(spark, archive).collect())) == sorted(map(str, job(spark, sf0001).collect()))


def test_numbers_beyond_32_bits_are_null(spark):
    text = F.lit('{"speed": 1e39, "fuel_level": -1e39, "engine_temperature": 3.4e38, "odometer": 3000000000}')
    fields = ("speed", "fuel_level", "engine_temperature", "odometer")
    got = spark.range(1).select(J.decode_fields(text, fields).alias("p")).select(*J.typed_fields(F.col("p"), fields)).first()
    assert (got["speed"], got["fuel_level"], got["odometer"]) == (None, None, None) and got["engine_temperature"] > 3e38


def test_battery_drop_takes_the_first_of_equal_places(spark):
    from fleetpulse.operators.batteries import battery_drop_points
    volts = {
        "falls": [12.0, 12.0, 10.0, 10.0, 10.0, 10.0],
        # After the first and after the third reading the excess is the same.
        "ties": [12.0, 11.0, 12.0, 11.0],
        "constant": [12.1, 12.1, 12.1],
        "rises": [10.0, 11.0, 12.0],
        "single": [12.0],
        "impossible": [14.0, 0.0, 99.0, float("nan"), None],
    }
    rows = [reading(i + 1, vehicle_id=v, battery_voltage=x) for v, xs in volts.items() for i, x in enumerate(xs)]
    df = spark.createDataFrame(rows, ARCHIVE_SCHEMA)
    for span in (1, 2, 600):
        got = {r["vehicle_id"]: tuple(r)[1:] for r in battery_drop_points(df, span=span).collect()}
        assert set(got) == {"falls", "ties"}
        assert got["falls"] == (T0 + dt.timedelta(seconds=3), 2, 4, 12.0, 10.0)
        assert got["ties"][:4] == (T0 + dt.timedelta(seconds=2), 1, 3, 12.0) and math.isclose(got["ties"][4], 34 / 3)
    assert battery_drop_points(df.limit(0)).count() == 0


def test_areas_hold_their_edges_but_not_their_notches(spark):
    from fleetpulse.operators.areas import area_visits
    # A square with a notch cut from above down to its middle, and a triangle over several cells.
    # "beside" is a hundred-millionth of a degree outside both.
    areas = spark.createDataFrame(
        [(1, [(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (1.0, 1.0), (0.0, 2.0)]), (2, [(-5.0, -5.0), (5.0, -5.0), (0.0, 5.0)]), (3, [])],
        "area int, corners array<struct<longitude:double, latitude:double>>")
    places = {"notch": ("1.0", "1.5"), "tip": ("1", "1"), "slope": ("1.25", "1.25"), "corner": ("2.0", "2.0"), "beside": ("2.00000001", "1.0"),
              "level": ("-1.0", "1.0"), "below": ("0.5", "-5.0"), "text": ("1.0", "north"), "none": (None, "1.0"), "far": ("1", "99999")}
    rows = [reading(i, vehicle_id=v, longitude=x, latitude=y, speed=None if v == "tip" else float(i))
            for i, (v, (x, y)) in enumerate(places.items())]
    df = spark.createDataFrame(rows + [reading(50, vehicle_id="tip", longitude="1", latitude="0.5", speed=7.0)], ARCHIVE_SCHEMA)
    for cell in ("0.3", "1", "100"):
        got = area_visits(df, areas, cell).collect()
        assert {(r["area"], r["vehicle_id"]) for r in got} == {
            (1, "tip"), (1, "slope"), (1, "corner"), (2, "notch"), (2, "tip"), (2, "slope"), (2, "level"), (2, "below")}
        tip = next(r for r in got if r["area"] == 1 and r["vehicle_id"] == "tip")
        assert (tip["first_inside"], tip["last_inside"], tip["readings"], tip["max_speed"]) == (
            T0 + dt.timedelta(seconds=1), T0 + dt.timedelta(seconds=50), 2, 7.0)
