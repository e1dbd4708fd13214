"""Property tests: generated payloads decode and classify as the plain-Python rules say."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetpulse.operators import messages as M
from fleetpulse.schema import MESSAGE_SCHEMA, READING_NAMES
from tests import brute as B
from tests.compare import assert_same_rows

T0 = dt.datetime(2026, 3, 4)

# Made-up field values, of the shapes devices and faulty senders produce: one-decimal
# floats, integers, numbers sent as text, booleans, nulls, unicode text and
# timestamps in several forms.
values = st.one_of(
    st.none(),
    st.integers(-5, 200_000),
    st.integers(-1000, 10000).map(lambda i: i / 10),
    st.booleans(),
    st.text(max_size=6),
    st.sampled_from(["n/a", "12.5", "0417", " 0417", "NOT OK", "not ok", "OK "]),
    st.integers(0, 86_399).map(lambda s: (T0 + dt.timedelta(seconds=s)).strftime("%Y-%m-%d %H:%M:%S")),
    st.integers(0, 86_399).map(lambda s: (T0 + dt.timedelta(seconds=s)).strftime("%Y-%m-%dT%H:%M:%SZ")),
    st.integers(0, 86_399).map(lambda s: (T0 + dt.timedelta(seconds=s)).strftime("%d/%m/%Y %H:%M:%S")),
)
objects = st.dictionaries(st.sampled_from([*READING_NAMES, "firmware"]), values, max_size=18)
# Some payloads are deliberately corrupted (truncated objects, non-objects).
payloads = st.one_of(
    objects.map(lambda d: json.dumps(d)),
    objects.map(lambda d: json.dumps(d, ensure_ascii=False)),
    objects.map(lambda d: json.dumps(d)[:-3]),
    st.sampled_from(["", "null", "[1, 2]", "42", '"text"', "{}", "{oops"]),
)


def _frame(spark, texts):
    rows = [("database", 0, i, T0, 0, None, t.encode("utf-8")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(payloads, min_size=50, max_size=150))
def test_decoding_matches_rules(spark, texts):
    got = M.decode_database_topic(_frame(spark, texts)).collect()
    want = []
    for i, t in enumerate(texts):
        d = B.decode(t.encode("utf-8"), READING_NAMES)
        want.append((0, i, d is not None, *[(d or {}).get(n) for n in READING_NAMES]))
    assert_same_rows(got, want)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(payloads, min_size=50, max_size=150))
def test_reject_reasons_match_rules(spark, texts):
    got = M.database_topic_rejects(_frame(spark, texts)).collect()
    want = []
    for i, t in enumerate(texts):
        if t == "":
            want.append((0, i, "empty", ()))
            continue
        try:
            obj = json.loads(t)
        except ValueError:
            want.append((0, i, "not_json", ()))
            continue
        if not isinstance(obj, dict):
            want.append((0, i, "not_object", ()))
            continue
        missing = tuple(k for k in READING_NAMES if k not in obj)
        if missing:
            want.append((0, i, "missing_keys", missing))
    assert_same_rows(got, want)


# Made-up refund documents: ids padded, prefixed or numeric, amounts as numbers or text with
# varying precision, dates in accepted and rejected shapes.
ids = st.one_of(st.none(), st.integers(0, 10**12).map(str), st.integers(0, 999).map(lambda i: f" {i:05d} "),
                st.integers(0, 999).map(lambda i: f"R-{i}"), st.integers(0, 999))
amounts = st.one_of(st.none(), st.integers(-10**4, 10**6).map(lambda i: i / 1000),
                    st.integers(0, 10**6).map(lambda i: f"{i / 100:.2f}"), st.sampled_from(["1e3", "12,50", "n/a"]),
                    st.integers(0, 10**5), st.booleans())
dates = st.one_of(st.none(), st.sampled_from(
    ["2026-03-04 09:58:42", "2026-03-04", "2026-03-04T09:58:42Z", "04/03/2026", "2026-02-30", "1772582400"]))
documents = st.fixed_dictionaries({"refund_id": ids, "transaction_id": ids, "amount_refunded": amounts,
                                   "refund_date": dates, "reason": st.one_of(st.none(), st.text(max_size=5))})


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(documents, min_size=30, max_size=100))
def test_refund_rules_match(spark, docs):
    from fleetpulse.operators.refunds import refund_table
    from tests import test_refunds as R

    feed = spark.createDataFrame([(i, T0, json.dumps(d)) for i, d in enumerate(docs)],
                                 "feed_offset bigint, received_at timestamp, body string")
    parsed = [((T0, i), json.loads(json.dumps(d), parse_float=R.decimal.Decimal)) for i, d in enumerate(docs)]
    want = R.latest((o, R.ident(d.get("refund_id")),
                     (R.ident(d.get("transaction_id")), R.text(d.get("reason")), R.amount(d.get("amount_refunded")),
                      R.date(d.get("refund_date")))) for o, d in parsed)
    assert_same_rows(refund_table(feed).collect(), want)


# Made-up timing-log lines: well-formed slice, full-table and consumer lines with odd spacing,
# exponents, glued lines and summary lines.
numbers = st.one_of(st.floats(0, 100, allow_nan=False).map(repr), st.integers(0, 10**6).map(str),
                    st.sampled_from(["1e-07", "9.5E-06", "2.5e+3", "0.0", ".5", "1.", "-1.0"]))
lines = st.one_of(
    st.tuples(st.integers(0, 999), numbers).map(lambda t: f"batch # {t[0]}, time: {t[1]} s"),
    st.tuples(st.sampled_from(["", " ", "  ", "\t"]), st.integers(0, 99), numbers, st.sampled_from(["", " "])).map(
        lambda t: f"{t[0]}batch # {t[1]}, time: {t[2]} s{t[3]}"),
    st.tuples(st.integers(0, 99), numbers).map(lambda t: f"batch #  {t[0]}, time: {t[1]} s"),
    numbers.map(lambda n: f"full DB , time: {n} s"),
    st.tuples(st.sampled_from(["consumer_agg_car", "x", "a b"]), numbers, st.sampled_from([" s", "s"])).map(
        lambda t: f"{t[0]}.py: {t[1]}{t[2]}"),
    st.tuples(st.integers(0, 9), numbers).map(lambda t: f"batch # {t[0]}, time: {t[1]} sbatch # 1, time: 2 s"),
    st.sampled_from(["", "Average time taken per batch: 0.9106 s", "Average entries per second: 402.44"]),
)
