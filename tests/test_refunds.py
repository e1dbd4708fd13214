"""Refund feed jobs against a plain-Python restatement of the loading rules."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import json
import re

from fleetpulse.operators.refunds import customer_duplicates, document_rejects
from fleetpulse.operators import refunds as R
from fleetpulse.plans import refunds as refund_jobs
from tests import brute as B
from tests.compare import assert_same_rows

CENT = decimal.Decimal("0.01")
PLAIN = re.compile(r"-?[0-9]+(\.[0-9]+)?")
SHAPES = ((re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"), "%Y-%m-%d %H:%M:%S"),
          (re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}"), "%Y-%m-%d"),
          (re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"), "%Y-%m-%dT%H:%M:%SZ"))


def docs(folder):
    out = []
    for r in B.load(folder, "refund_feed"):
        try:
            obj = json.loads(r["body"], parse_float=decimal.Decimal) if r["body"] is not None else None
        except ValueError:
            obj = None
        if isinstance(obj, dict):
            out.append(((r["received_at"], r["feed_offset"]), obj))
    return out


def ident(v):
    if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
        v = str(v)
    if not isinstance(v, str):
        return None
    t = v.strip(" ")
    return int(t) if re.fullmatch(r"[0-9]+", t) and int(t) < 2**63 else None


def amount(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, decimal.Decimal)):
        d = decimal.Decimal(v)
    elif isinstance(v, str) and PLAIN.fullmatch(v):
        d = decimal.Decimal(v)
    else:
        return None
    d = d.quantize(CENT, rounding=decimal.ROUND_HALF_UP)
    return d if abs(d) < decimal.Decimal("1e8") else None


def date(v):
    if not isinstance(v, str):
        return None
    for pat, fmt in SHAPES:
        if pat.fullmatch(v):
            try:
                return dt.datetime.strptime(v, fmt)
            except ValueError:
                return None
    return None


def text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v) if not isinstance(v, decimal.Decimal) else str(v)


def latest(pairs):
    best = {}
    for order, key, row in pairs:
        if key is not None and (key not in best or order > best[key][0]):
            best[key] = (order, row)
    return [(k, *v[1]) for k, v in best.items()]


def refunds(folder):
    return latest((o, ident(d.get("refund_id")),
                   (ident(d.get("transaction_id")), text(d.get("reason")), amount(d.get("amount_refunded")),
                    date(d.get("refund_date")))) for o, d in docs(folder))


def test_refund_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(refund_jobs.refund_tables(spark, folder).collect(), refunds(folder))


def test_feed_customers(spark, sf001, odd):
    for folder in (sf001, odd):
        def row(d):
            cd = d.get("customer_details")
            cd = cd if isinstance(cd, dict) else {}
            return tuple(text(cd.get(c)) for c in ("name", "email", "phone", "address"))
        want = latest((o, ident(d.get("customer_id")), row(d)) for o, d in docs(folder))
        assert_same_rows(refund_jobs.feed_customers(spark, folder).collect(), want)


def test_feed_transactions(spark, sf001, odd):
    for folder in (sf001, odd):
        def row(d):
            td = d.get("transaction_details")
            td = td if isinstance(td, dict) else {}
            return (ident(d.get("customer_id")), text(td.get("payment_method")), date(td.get("transaction_date")),
                    amount(td.get("order_total")))
        want = latest((o, ident(d.get("transaction_id")), row(d)) for o, d in docs(folder))
        assert_same_rows(refund_jobs.feed_transactions(spark, folder).collect(), want)


def quantity(v):
    if isinstance(v, bool) or not isinstance(v, (int, decimal.Decimal)):
        return None
    return int(v) if decimal.Decimal(v) == decimal.Decimal(v).to_integral_value() else None


def items(d):
    td = d.get("transaction_details")
    arr = td.get("order_items") if isinstance(td, dict) else None
    return [it if isinstance(it, dict) else {} for it in arr] if isinstance(arr, list) else []


def test_feed_order_items(spark, sf001, odd):
    for folder in (sf001, odd):
        pairs = []
        for o, d in docs(folder):
            for pos, it in enumerate(items(d)):
                pairs.append(((*o, pos), ident(it.get("item_id")),
                              (ident(d.get("transaction_id")), text(it.get("item_name")), quantity(it.get("quantity")),
                               amount(it.get("unit_price")))))
        assert_same_rows(refund_jobs.feed_order_items(spark, folder).collect(), latest(pairs))


def test_customer_refund_totals(spark, sf001, odd):
    for folder in (sf001, odd):
        latest_refunds = latest((o, ident(d.get("refund_id")),
                                 (ident(d.get("customer_id")), amount(d.get("amount_refunded")),
                                  date(d.get("refund_date")))) for o, d in docs(folder))
        acc = collections.defaultdict(list)
        for _, cust, amt, day in latest_refunds:
            if cust is not None:
                acc[cust].append((amt, day))
        want = []
        for cust, xs in acc.items():
            amts = [a for a, _ in xs if a is not None]
            days = [t for _, t in xs if t is not None]
            want.append((cust, len(xs), sum(amts) if amts else None, max(days) if days else None))
        assert_same_rows(refund_jobs.customer_refund_totals(spark, folder).collect(), want)


def test_refund_amount_checks(spark, sf001, odd):
    for folder in (sf001, odd):
        def row(d):
            td = d.get("transaction_details")
            total = amount(td.get("order_total")) if isinstance(td, dict) else None
            lines = [(quantity(it.get("quantity")), amount(it.get("unit_price"))) for it in items(d)]
            items_total = (sum(q * p for q, p in lines)
                           if lines and all(q is not None and p is not None for q, p in lines) else None)
            return amount(d.get("amount_refunded")), total, items_total
        want = []
        for rid, amt, total, it_total in latest((o, ident(d.get("refund_id")), row(d)) for o, d in docs(folder)):
            if amt is not None and total is not None and amt > total:
                want.append((rid, "refund_exceeds_order", amt, total, it_total))
            if it_total is not None and total is not None and it_total != total:
                want.append((rid, "items_mismatch", amt, total, it_total))
        assert_same_rows(refund_jobs.refund_amount_checks(spark, folder).collect(), want)


def test_refund_document_rejects(spark, sf001, odd):
    for folder in (sf001, odd):
        want = []
        for r in B.load(folder, "refund_feed"):
            body = r["body"]
            if body is None or body.strip() == "":
                want.append((r["feed_offset"], "null_body"))
                continue
            try:
                obj = json.loads(body, parse_float=decimal.Decimal)
            except ValueError:
                obj = None
            if not isinstance(obj, dict):
                want.append((r["feed_offset"], "not_json"))
            elif ident(obj.get("refund_id")) is None:
                want.append((r["feed_offset"], "bad_refund_id"))
            elif amount(obj.get("amount_refunded")) is None:
                want.append((r["feed_offset"], "bad_amount"))
        assert_same_rows(refund_jobs.refund_document_rejects(spark, folder).collect(), want)


def test_refund_upsert(spark, sf001, odd):
    for folder in (sf001, odd):
        source = refunds(folder)
        keys = {r[0] for r in source}
        target = [tuple(r.values()) for r in B.load(folder, "refund_records")]
        kept = [r for r in target if r[0] is None or r[0] not in keys]
        assert_same_rows(refund_jobs.refund_upsert(spark, folder).collect(), kept + source)


def test_documents_build_one_per_refund(spark, sf001):
    rows = refund_jobs.refund_documents_build(spark, sf001).collect()
    ids = {r["refund_id"] for r in B.load(sf001, "refund_records") if r["refund_id"] is not None}
    assert sorted(r["refund_id"] for r in rows) == sorted(ids)
    for r in rows:
        doc = json.loads(r["document"])
        assert int(doc["refund_id"]) == r["refund_id"]
        assert isinstance(doc["transaction_details"]["order_items"], list)
        assert doc["amount_refunded"] is None or isinstance(doc["amount_refunded"], (int, float))


def test_documents_build_round_trips_through_the_loader(spark, odd):
    """Documents built from the extracts load back into the same refunds, transactions and items."""
    from pyspark.sql import functions as F

    from fleetpulse.operators import refunds as R

    tables = {k: spark.read.parquet(f"{odd}/{t}.parquet") for k, t in
              (("customers", "refund_customers"), ("transactions", "refund_transactions"),
               ("refunds", "refund_records"), ("items", "refund_order_items"))}
    docs = R.build_documents(**tables)
    feed = docs.select(F.col("refund_id").alias("feed_offset"), F.lit("2026-03-04 00:00:00").cast("timestamp")
                       .alias("received_at"), F.col("document").alias("body"))
    assert_same_rows(R.refund_table(feed).collect(), R._one_per_key(tables["refunds"], "refund_id").collect())
    # Every transaction a refund points at comes back as the extract's chosen row; one missing
    # from the extract comes back with empty details.
    one_tx = R._one_per_key(tables["transactions"], "transaction_id")
    pointed = (R._one_per_key(tables["refunds"], "refund_id").select("transaction_id")
               .filter(F.col("transaction_id").isNotNull()).distinct())
    assert_same_rows(R.transaction_table(feed).collect(), pointed.join(one_tx, "transaction_id", "left").collect())


def test_addresses_match_character_by_character(spark):
    """Made-up addresses: a capital sigma at the end of a word, and a dotted capital I."""
    rows = [(1, " ΟΔΟΣ@X "), (2, "οδοσ@x"), (3, "İ@x"), (4, "i@x"), (5, "ı@x")]
    customers = spark.createDataFrame(rows, "customer_id bigint, email string")
    got = {r["email"]: r["customer_ids"] for r in customer_duplicates(customers).collect()}
    assert got == {"οδοσ@x": [1, 2], "i@x": [3, 4]}


def test_long_plain_amounts_are_no_rejects(spark):
    """Made-up documents: amounts with more digits than a money column holds, and one that is no amount."""
    amounts = ['"123456789012345678901234.5"', "12", '"1e3"', "null"]
    bodies = [(k, f'{{"refund_id": "{k}", "amount_refunded": {a}}}') for k, a in enumerate(amounts)]
    feed = spark.createDataFrame(bodies, "feed_offset bigint, body string")
    got = {r["feed_offset"]: r["reason"] for r in document_rejects(feed).collect()}
    assert got == {2: "bad_amount", 3: "bad_amount"}


def test_every_feed_row_is_loaded_or_set_aside(spark, scratch):
    """Made-up bodies that parsers disagree about: trailing text, glued objects, single quotes, repeated keys."""
    good = '{"refund_id": "7", "amount_refunded": 1.5, "customer_id": "3"}'
    bodies = [good, good + " x", good + good, "{'refund_id': '8', 'amount_refunded': 1}", None, " ", "[1]", "5", '{"refund_id": "9"',
              '{"refund_id": "1", "refund_id": "10", "amount_refunded": "2"}', '{"refund_id": "11", "amount_refunded": NaN}']
    reasons = [None, "not_json", "not_json", "not_json", "null_body", "null_body", "not_json", "not_json", "not_json", None, "not_json"]
    feed = spark.createDataFrame([(k, dt.datetime(2026, 3, 2), b) for k, b in enumerate(bodies)],
                                 "feed_offset bigint, received_at timestamp, body string")
    folder = f"{scratch}/bodies"
    feed.write.parquet(f"{folder}/refund_feed.parquet")
    loaded = refund_jobs.refund_tables(spark, folder, output=f"{folder}/out")
    assert sorted(r["refund_id"] for r in loaded.collect()) == [7, 10]
    aside = {r["feed_offset"]: r["reason"] for r in spark.read.parquet(f"{folder}/out/rejected").collect()}
    assert aside == {k: r for k, r in enumerate(reasons) if r}
    got = {r["feed_offset"]: r["reason"] for r in refund_jobs.refund_document_rejects(spark, folder).collect()}
    assert got == aside


def test_refund_history(spark, sf001, odd):
    """Changes between successive documents in plain Python; the last versions are the current refunds."""
    for folder in (sf001, odd):
        docs = R.refund_rows(R.documents(refund_jobs._feed(spark, folder))).filter("refund_id IS NOT NULL").collect()
        fields = ("transaction_id", "reason", "amount_refunded", "refund_date")
        runs = collections.defaultdict(list)
        for r in sorted(docs, key=lambda r: (r["received_at"], r["feed_offset"])):
            now = tuple(r[f] for f in fields)
            if not runs[r["refund_id"]] or runs[r["refund_id"]][-1][0] != now:
                runs[r["refund_id"]].append((now, r["received_at"]))
        ends = {k: [at for _, at in v[1:]] + [None] for k, v in runs.items()}
        want = [(k, n + 1, *now, at, ends[k][n]) for k, v in runs.items() for n, (now, at) in enumerate(v)]
        history = refund_jobs.refund_history(spark, folder)
        assert_same_rows(history.collect(), want)
        current = history.filter("valid_to IS NULL").select("refund_id", *fields)
        assert_same_rows(current.collect(), [tuple(r) for r in refund_jobs.refund_tables(spark, folder).collect()])


def test_customer_groups_follow_long_chains_and_hubs(spark):
    from fleetpulse.operators.accounts import customer_groups
    from fleetpulse.schema import CUSTOMERS_SCHEMA
    # Made-up customers. 100 to 399 are a chain in shuffled order: each shares a phone number or address with the next.
    order = sorted(range(100, 400), key=lambda i: i * 7919 % 1009)
    rows = [(c, "x", f" Link{i // 2}@x.example ", f"+{(i + 1) // 2}-55", None) for i, c in enumerate(order)]
    rows += [(c, "x", "HUB@x.example", None, None) for c in range(1000, 1500)]
    rows += [(7, "x", None, None, None), (8, "x", " ", "none", None), (9, "x", "", "n/a", None), (None, "x", "hub@x.example", "+1-55", None)]
    df = spark.createDataFrame(rows + rows[:5], CUSTOMERS_SCHEMA)
    got = {r["customer_id"]: (r["group_id"], r["customers"]) for r in customer_groups(df).collect()}
    want = {c: (100, 300) for c in order} | {c: (1000, 500) for c in range(1000, 1500)} | {c: (c, 1) for c in (7, 8, 9)}
    assert got == want
    assert customer_groups(df.limit(0)).count() == 0
