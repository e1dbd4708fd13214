"""Refund documents and their four relational tables.

Documents arrive as nested JSON in a feed. They are parsed once into Spark
VARIANT values, split into customers, transactions, refunds and order items,
and reduced to the latest version of each key. "Latest" is the greatest
``(received_at, feed_offset)`` (then the later array position for items); it
is taken with ``max_by`` inside a hash aggregate, which combines map-side, so
a hot key (a leasing account on many orders) never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.functions import refund_rules as V
from fleetpulse.functions.json_codec import is_json_object, json_text
from fleetpulse.functions.records import decimals_to_double
from fleetpulse.schema import REFUNDS_SCHEMA

TOTAL_TYPE = "decimal(20,2)"


def parsed_bodies(feed: DataFrame) -> DataFrame:
    """The feed with each body as VARIANT ``v``, null unless the body is one JSON object.

    Loading and setting aside both go by this column, so a row is always one or
    the other. A repeated key is legal JSON, and its last value counts; the
    session is set to read it so.
    """
    feed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = json_text(F.col("body"))
    return feed.withColumn("v", F.try_parse_json(F.when(is_json_object(text), text)))


def documents(feed: DataFrame) -> DataFrame:
    """Feed rows whose body is a JSON object, with the body parsed as VARIANT ``v``."""
    return parsed_bodies(feed).select("feed_offset", "received_at", "v").filter("v IS NOT NULL")


def _version() -> Column:
    return F.struct("received_at", "feed_offset")


def latest(df: DataFrame, key: str, cols: list[str], order: Column | None = None) -> DataFrame:
    """One row per non-null ``key``: the ``cols`` of its latest version."""
    order = _version() if order is None else order
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*cols), order).alias("_r"))
        .select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])
    )


def refund_rows(docs: DataFrame) -> DataFrame:
    """Refund columns of each document by the value rules (plus version columns)."""
    v = F.col("v")
    return docs.select(
        "received_at", "feed_offset",
        V.id_value(V.text(v, "$.refund_id")).alias("refund_id"),
        V.id_value(V.text(v, "$.transaction_id")).alias("transaction_id"),
        V.text(v, "$.reason").alias("reason"),
        V.amount(V.field(v, "$.amount_refunded")).alias("amount_refunded"),
        V.date_value(V.text(v, "$.refund_date")).alias("refund_date"),
        V.id_value(V.text(v, "$.customer_id")).alias("customer_id"),
    )


def refund_table(feed: DataFrame) -> DataFrame:
    """Refunds table: latest version per refund id."""
    return refunds_of(documents(feed))


def refunds_of(docs: DataFrame) -> DataFrame:
    """Refunds table from parsed documents (see :func:`documents`)."""
    cols = [f.name for f in REFUNDS_SCHEMA.fields if f.name != "refund_id"]
    return latest(refund_rows(docs), "refund_id", cols)


#: Seconds of a refund's documents that one task puts in order.
HISTORY_SPAN = 86_400


def refund_history(feed: DataFrame) -> DataFrame:
    """Every version of each refund, with the time from which and until which it was valid.

    A document starts a version if it differs from the refund's one before it.
    Documents are compared day by day, each day's first one with the last of an
    earlier day, so that a refund with very many resends is spread over tasks.
    Only versions are then numbered per refund.
    """
    fields = ["transaction_id", "reason", "amount_refunded", "refund_date"]
    rows = refund_rows(documents(feed)).filter("refund_id IS NOT NULL").select(
        "refund_id", "received_at", "feed_offset", F.struct(*fields).alias("now"),
        F.floor(F.col("received_at").cast("double") / HISTORY_SPAN).alias("span"))
    last = rows.groupBy("refund_id", "span").agg(F.max_by("now", _version()).alias("last"))
    earlier = last.withColumn("earlier", F.lag("last").over(Window.partitionBy("refund_id").orderBy("span"))).drop("last")
    order = Window.partitionBy("refund_id", "span").orderBy("received_at", "feed_offset")
    before = rows.withColumn("before", F.lag("now").over(order)).join(earlier, ["refund_id", "span"])
    changed = before.filter(~F.coalesce("before", "earlier").eqNullSafe(F.col("now")))
    versions = Window.partitionBy("refund_id").orderBy("received_at", "feed_offset")
    return changed.select(
        "refund_id", F.row_number().over(versions).cast("bigint").alias("version"), "now.*",
        F.col("received_at").alias("valid_from"), F.lead("received_at").over(versions).alias("valid_to"))


def customer_table(feed: DataFrame) -> DataFrame:
    """Customers table: latest document per customer id, details as sent."""
    return customers_of(documents(feed))


def customers_of(docs: DataFrame) -> DataFrame:
    """Customers table from parsed documents."""
    v = F.col("v")
    rows = docs.select(
        "received_at", "feed_offset",
        V.id_value(V.text(v, "$.customer_id")).alias("customer_id"),
        *[V.text(v, f"$.customer_details.{c}").alias(c) for c in ("name", "email", "phone", "address")],
    )
    return latest(rows, "customer_id", ["name", "email", "phone", "address"])


def transaction_table(feed: DataFrame) -> DataFrame:
    """Transactions table: latest document per transaction id."""
    return transactions_of(documents(feed))


def transactions_of(docs: DataFrame) -> DataFrame:
    """Transactions table from parsed documents."""
    v = F.col("v")
    rows = docs.select(
        "received_at", "feed_offset",
        V.id_value(V.text(v, "$.transaction_id")).alias("transaction_id"),
        V.id_value(V.text(v, "$.customer_id")).alias("customer_id"),
        V.text(v, "$.transaction_details.payment_method").alias("payment_method"),
        V.date_value(V.text(v, "$.transaction_details.transaction_date")).alias("transaction_date"),
        V.amount(V.field(v, "$.transaction_details.order_total")).alias("order_total"),
    )
    return latest(rows, "transaction_id", ["customer_id", "payment_method", "transaction_date", "order_total"])


def item_lines(docs: DataFrame) -> DataFrame:
    """One row per element of each document's order_items array, with its position."""
    v = F.col("v")
    items = F.try_variant_get(v, "$.transaction_details.order_items", "array<variant>")
    return docs.select(
        "received_at", "feed_offset",
        V.id_value(V.text(v, "$.transaction_id")).alias("transaction_id"),
        F.posexplode(items).alias("pos", "it"),
    ).select(
        "received_at", "feed_offset", "pos", "transaction_id",
        V.id_value(V.text(F.col("it"), "$.item_id")).alias("item_id"),
        V.text(F.col("it"), "$.item_name").alias("item_name"),
        V.whole_number(V.field(F.col("it"), "$.quantity")).alias("quantity"),
        V.amount(V.field(F.col("it"), "$.unit_price")).alias("unit_price"),
    )


def item_table(feed: DataFrame) -> DataFrame:
    """Order items table: latest document (then later position) per item id."""
    return items_of(documents(feed))


def items_of(docs: DataFrame) -> DataFrame:
    """Order items table from parsed documents."""
    order = F.struct("received_at", "feed_offset", "pos")
    return latest(item_lines(docs), "item_id", ["transaction_id", "item_name", "quantity", "unit_price"], order)


def split_documents(docs: DataFrame) -> dict[str, DataFrame]:
    """The four tables from parsed documents (see :func:`documents`).

    Persist ``docs`` when all four are written, so the feed is parsed once.
    """
    return {
        "customers": customers_of(docs),
        "transactions": transactions_of(docs),
        "refunds": refunds_of(docs),
        "items": items_of(docs),
    }


def document_rejects(feed: DataFrame, with_body: bool = False) -> DataFrame:
    """Feed rows that cannot be loaded, with the first reason that applies."""
    body, v = F.col("body"), F.col("v")
    rid = V.field(v, "$.refund_id")
    amt = V.field(v, "$.amount_refunded")
    reason = (
        F.when(body.isNull() | (F.regexp_replace(body, r"\s", "") == ""), F.lit("null_body"))
        .when(v.isNull(), F.lit("not_json"))
        .when(V.id_value(V.text(v, "$.refund_id")).isNull() | rid.isNull() | F.is_variant_null(rid),
              F.lit("bad_refund_id"))
        .when(~V.is_amount(amt), F.lit("bad_amount"))
    )
    cols = ["feed_offset", "reason", *(["body"] if with_body else [])]
    return parsed_bodies(feed).withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(*cols)


def _pk_rows(df: DataFrame, key: str) -> DataFrame:
    """Offending primary-key values: repeated values and the null key, with row counts."""
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.filter(F.col("key_value").isNull() | (F.col("row_count") > 1))


def _fk_rows(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Dangling foreign-key values with the number of child rows carrying each.

    The child side is first reduced to one row per value (a map-side combined
    count), so a value shared by many rows crosses the shuffle once per task.
    """
    values = child.filter(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("key_value")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    keys = parent.filter(F.col(pk).isNotNull()).select(F.col(pk).alias("key_value")).distinct()
    return values.join(keys, "key_value", "left_anti")


def constraint_rows(customers: DataFrame, transactions: DataFrame, refunds: DataFrame,
                    items: DataFrame) -> DataFrame:
    """Every offending key value per declared constraint."""
    parts = [
        ("customers_pk", _pk_rows(customers, "customer_id")),
        ("transactions_pk", _pk_rows(transactions, "transaction_id")),
        ("refunds_pk", _pk_rows(refunds, "refund_id")),
        ("items_pk", _pk_rows(items, "item_id")),
        ("transactions_customer_fk", _fk_rows(transactions, "customer_id", customers, "customer_id")),
        ("refunds_transaction_fk", _fk_rows(refunds, "transaction_id", transactions, "transaction_id")),
        ("items_transaction_fk", _fk_rows(items, "transaction_id", transactions, "transaction_id")),
    ]
    out = None
    for name, df in parts:
        df = df.select(F.lit(name).alias("constraint_name"), F.col("key_value").cast("bigint"), "row_count")
        out = df if out is None else out.unionByName(df)
    return out


CONSTRAINTS = ("customers_pk", "transactions_pk", "refunds_pk", "items_pk",
               "transactions_customer_fk", "refunds_transaction_fk", "items_transaction_fk")


def constraint_counts(rows: DataFrame) -> DataFrame:
    """Violating rows per constraint, all seven constraints present."""
    spark = rows.sparkSession
    names = spark.createDataFrame([(c,) for c in CONSTRAINTS], "constraint_name string")
    sums = rows.groupBy("constraint_name").agg(F.sum("row_count").alias("violations"))
    return names.join(F.broadcast(sums), "constraint_name", "left").select(
        "constraint_name", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations")
    )


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Target rows whose key the source lacks (or null), unchanged, plus every source row."""
    keys = source.select(key).filter(F.col(key).isNotNull()).distinct()
    # Rows without a key match nothing; in the join they would all meet in one task.
    kept = target.filter(F.col(key).isNotNull()).join(keys, key, "left_anti").select(*target.columns)
    return kept.unionByName(target.filter(F.col(key).isNull())).unionByName(source.select(*target.columns))


def folded(name: str) -> Column:
    """A text column without outer blanks, each character in lower case by itself.

    ``lower`` alone treats two capitals by context or as two characters: a sigma
    at the end of a word, and the dotted I.
    """
    return F.lower(F.translate(F.regexp_replace(name, r"^\s+|\s+$", ""), "Σİ", "σi"))


def refunds_by_reason_monthly(records: DataFrame) -> DataFrame:
    """Refund counts and totals per UTC month and normalised reason."""
    return (
        records.distinct()
        .select(
            F.trunc(F.to_date("refund_date"), "month").alias("month"),
            folded("reason").alias("reason"),
            "amount_refunded",
        )
        .groupBy("month", "reason")
        .agg(F.count(F.lit(1)).alias("refunds"), F.sum("amount_refunded").cast(TOTAL_TYPE).alias("total_refunded"))
    )


def customer_refund_totals(feed: DataFrame) -> DataFrame:
    """Per customer of the latest refund versions: count, total and last date."""
    refunds = latest(refund_rows(documents(feed)), "refund_id",
                     ["customer_id", "amount_refunded", "refund_date"])
    return (
        refunds.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("refunds"), F.sum("amount_refunded").cast(TOTAL_TYPE).alias("total_refunded"),
             F.max("refund_date").alias("last_refund_date"))
    )


def _items_total(v: Column) -> Column:
    """Sum of quantity * unit_price over the items; null if empty or any line lacks either."""
    items = F.try_variant_get(v, "$.transaction_details.order_items", "array<variant>")
    lines = F.transform(items, lambda it: V.whole_number(V.field(it, "$.quantity")).cast("decimal(10,0)")
                        * V.amount(V.field(it, "$.unit_price")))
    total = F.aggregate(lines, F.lit(0).cast("decimal(38,2)"), lambda acc, x: acc + x)
    has_gap = F.exists(lines, lambda x: x.isNull())
    return F.when((F.size(items) > 0) & ~has_gap, total.cast(TOTAL_TYPE))


def refund_amount_checks(feed: DataFrame) -> DataFrame:
    """Refunds exceeding their order, and orders whose lines do not add up."""
    v = F.col("v")
    rows = documents(feed).select(
        "received_at", "feed_offset",
        V.id_value(V.text(v, "$.refund_id")).alias("refund_id"),
        V.amount(V.field(v, "$.amount_refunded")).alias("amount_refunded"),
        V.amount(V.field(v, "$.transaction_details.order_total")).alias("order_total"),
        _items_total(v).alias("items_total"),
    )
    cur = latest(rows, "refund_id", ["amount_refunded", "order_total", "items_total"])
    checks = F.array(
        F.when(F.col("amount_refunded") > F.col("order_total"), F.lit("refund_exceeds_order")),
        F.when(F.col("items_total") != F.col("order_total"), F.lit("items_mismatch")),
    )
    return cur.select("refund_id", F.explode(checks).alias("check_name"), "amount_refunded", "order_total",
                      "items_total").filter(F.col("check_name").isNotNull())


def customer_duplicates(customers: DataFrame) -> DataFrame:
    """E-mail addresses (trimmed, lower-cased) used by two or more customer ids."""
    return (
        customers.filter(F.col("customer_id").isNotNull() & F.col("email").isNotNull())
        .select(folded("email").alias("email"), "customer_id")
        .distinct()
        .groupBy("email")
        .agg(F.sort_array(F.collect_list("customer_id")).alias("customer_ids"), F.count(F.lit(1)).alias("customers"))
        .filter(F.col("customers") >= 2)
    )


def customer_duplicate_members(customers: DataFrame) -> DataFrame:
    """``(email, customer_id)`` rows for every e-mail used by two or more ids, without arrays.

    Counting ids per address is a map-side combined aggregate, and the
    members are found by joining the distinct pairs back, so an address
    shared by very many ids is never gathered into one row.
    """
    pairs = (
        customers.filter(F.col("customer_id").isNotNull() & F.col("email").isNotNull())
        .select(folded("email").alias("email"), "customer_id")
        .distinct()
    )
    shared = pairs.groupBy("email").agg(F.count(F.lit(1)).alias("_ids")).filter(F.col("_ids") >= 2).select("email")
    return pairs.join(shared, "email", "left_semi")


def _one_per_key(df: DataFrame, key: str) -> DataFrame:
    cols = [c for c in df.columns if c != key]
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(*cols)).alias("_r")).select(
        key, *[F.col(f"_r.{c}").alias(c) for c in cols]
    )


def build_documents(customers: DataFrame, transactions: DataFrame, refunds: DataFrame,
                    items: DataFrame, decimals_as_double: bool = False) -> DataFrame:
    """One nested JSON refund document per refund id, assembled from the tables.

    Keys repeated in the extracts are reduced to one row each first (the
    greatest row), items are grouped per transaction, and three equi-joins
    attach transaction, customer and items. Decimals are written as JSON numbers,
    exact by default or widened to double for readers that expect floats.
    """
    if decimals_as_double:
        transactions, refunds, items = (decimals_to_double(x) for x in (transactions, refunds, items))
    c = _one_per_key(customers, "customer_id")
    t = _one_per_key(transactions, "transaction_id")
    r = _one_per_key(refunds, "refund_id")
    i = _one_per_key(items, "item_id").groupBy("transaction_id").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("item_id").cast("string").alias("item_id"), "item_name", "quantity", "unit_price"
        ))).alias("order_items")
    )
    doc = (
        r.join(t, "transaction_id", "left").join(c, "customer_id", "left").join(i, "transaction_id", "left")
        .select(
            "refund_id",
            F.to_json(F.struct(
                F.col("customer_id").cast("string").alias("customer_id"),
                F.col("refund_id").cast("string").alias("refund_id"),
                F.col("transaction_id").cast("string").alias("transaction_id"),
                "reason", "amount_refunded",
                F.date_format("refund_date", "yyyy-MM-dd HH:mm:ss").alias("refund_date"),
                F.struct("name", "email", "phone", "address").alias("customer_details"),
                F.struct(
                    "payment_method",
                    F.date_format("transaction_date", "yyyy-MM-dd HH:mm:ss").alias("transaction_date"),
                    "order_total",
                    F.coalesce("order_items", F.array().cast(
                        T.ArrayType(i.schema["order_items"].dataType.elementType))).alias("order_items"),
                ).alias("transaction_details"),
            ), {"ignoreNullFields": "false"}).alias("document"),
        )
    )
    return doc


# DuckDB statements stating what the extract queries return (views named after the tables).
CONSTRAINT_ROWS_SQL = """
SELECT 'customers_pk' AS constraint_name, customer_id AS key_value, count(*) AS row_count
  FROM refund_customers GROUP BY 2 HAVING customer_id IS NULL OR count(*) > 1
UNION ALL SELECT 'transactions_pk', transaction_id, count(*) FROM refund_transactions
  GROUP BY 2 HAVING transaction_id IS NULL OR count(*) > 1
UNION ALL SELECT 'refunds_pk', refund_id, count(*) FROM refund_records
  GROUP BY 2 HAVING refund_id IS NULL OR count(*) > 1
UNION ALL SELECT 'items_pk', item_id, count(*) FROM refund_order_items
  GROUP BY 2 HAVING item_id IS NULL OR count(*) > 1
UNION ALL SELECT 'transactions_customer_fk', customer_id, count(*) FROM refund_transactions
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM refund_customers WHERE customer_id IS NOT NULL)
  GROUP BY 2
UNION ALL SELECT 'refunds_transaction_fk', transaction_id, count(*) FROM refund_records
  WHERE transaction_id IS NOT NULL
    AND transaction_id NOT IN (SELECT transaction_id FROM refund_transactions WHERE transaction_id IS NOT NULL)
  GROUP BY 2
UNION ALL SELECT 'items_transaction_fk', transaction_id, count(*) FROM refund_order_items
  WHERE transaction_id IS NOT NULL
    AND transaction_id NOT IN (SELECT transaction_id FROM refund_transactions WHERE transaction_id IS NOT NULL)
  GROUP BY 2
"""

CONSTRAINT_COUNTS_SQL = f"""
WITH r AS ({CONSTRAINT_ROWS_SQL}),
     n(constraint_name) AS (VALUES ('customers_pk'), ('transactions_pk'), ('refunds_pk'), ('items_pk'),
       ('transactions_customer_fk'), ('refunds_transaction_fk'), ('items_transaction_fk'))
SELECT n.constraint_name, CAST(coalesce(sum(r.row_count), 0) AS BIGINT) AS violations
FROM n LEFT JOIN r ON n.constraint_name = r.constraint_name GROUP BY 1
"""

REFUNDS_BY_REASON_MONTHLY_SQL = r"""
SELECT CAST(date_trunc('month', timezone('UTC', refund_date)) AS DATE) AS month,
       lower(regexp_replace(reason, '^\s+|\s+$', '', 'g')) AS reason,
       count(*) AS refunds, CAST(sum(amount_refunded) AS DECIMAL(20,2)) AS total_refunded
FROM (SELECT DISTINCT * FROM refund_records) GROUP BY 1, 2
"""

FEED_CUSTOMERS_SQL = r"""
WITH d AS (
  SELECT received_at, feed_offset, body,
         trim(json_extract_string(body, '$.customer_id')) AS cid
  FROM refund_feed WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
k AS (
  SELECT CASE WHEN regexp_full_match(cid, '[0-9]+') THEN TRY_CAST(cid AS BIGINT) END AS customer_id,
         {'r': received_at, 'o': feed_offset,
          'name': json_extract_string(body, '$.customer_details.name'),
          'email': json_extract_string(body, '$.customer_details.email'),
          'phone': json_extract_string(body, '$.customer_details.phone'),
          'address': json_extract_string(body, '$.customer_details.address')} AS v
  FROM d)
SELECT customer_id, max(v).name AS name, max(v).email AS email, max(v).phone AS phone, max(v).address AS address
FROM k WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

FEED_TRANSACTIONS_SQL = r"""
WITH d AS (
  SELECT received_at, feed_offset,
         trim(json_extract_string(body, '$.transaction_id')) AS tid,
         trim(json_extract_string(body, '$.customer_id')) AS cid,
         json_extract_string(body, '$.transaction_details.payment_method') AS payment_method,
         json_type(body, '$.transaction_details.transaction_date') AS dt_type,
         json_extract_string(body, '$.transaction_details.transaction_date') AS dt,
         json_type(body, '$.transaction_details.order_total') AS total_type,
         json_extract_string(body, '$.transaction_details.order_total') AS total
  FROM refund_feed WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
k AS (
  SELECT CASE WHEN regexp_full_match(tid, '[0-9]+') THEN TRY_CAST(tid AS BIGINT) END AS transaction_id,
         {'r': received_at, 'o': feed_offset,
          'customer_id': CASE WHEN regexp_full_match(cid, '[0-9]+') THEN TRY_CAST(cid AS BIGINT) END,
          'payment_method': payment_method,
          'transaction_date': CASE WHEN dt_type <> 'VARCHAR' THEN NULL
               WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(dt, '%Y-%m-%d %H:%M:%S')
               WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(dt, '%Y-%m-%d')
               WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                 THEN try_strptime(dt, '%Y-%m-%dT%H:%M:%SZ') END,
          'order_total': TRY_CAST(round(CASE
               WHEN total_type IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(total AS DECIMAL(38,18))
               WHEN total_type = 'VARCHAR' AND regexp_full_match(total, '-?[0-9]+(\.[0-9]+)?')
                 THEN TRY_CAST(total AS DECIMAL(38,18)) END, 2) AS DECIMAL(10,2))} AS v
  FROM d)
SELECT transaction_id, max(v).customer_id AS customer_id, max(v).payment_method AS payment_method,
       max(v).transaction_date AS transaction_date, max(v).order_total AS order_total
FROM k WHERE transaction_id IS NOT NULL GROUP BY transaction_id
"""

CUSTOMER_DUPLICATE_MEMBERS_SQL = r"""
WITH p AS (SELECT DISTINCT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email, customer_id
           FROM refund_customers WHERE customer_id IS NOT NULL AND email IS NOT NULL)
SELECT email, customer_id FROM p WHERE email IN (SELECT email FROM p GROUP BY email HAVING count(*) >= 2)
"""

CUSTOMER_DUPLICATES_SQL = r"""
SELECT email, list_sort(list(customer_id)) AS customer_ids, count(*) AS customers
FROM (SELECT DISTINCT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email, customer_id
      FROM refund_customers WHERE customer_id IS NOT NULL AND email IS NOT NULL)
GROUP BY 1 HAVING count(*) >= 2
"""

_LATEST_REFUNDS_CTE = r"""
d AS (
  SELECT received_at, feed_offset,
         trim(json_extract_string(body, '$.refund_id')) AS rid,
         trim(json_extract_string(body, '$.transaction_id')) AS tid,
         trim(json_extract_string(body, '$.customer_id')) AS cid,
         json_extract_string(body, '$.reason') AS reason,
         json_type(body, '$.refund_date') AS dt_type, json_extract_string(body, '$.refund_date') AS dt,
         json_type(body, '$.amount_refunded') AS amt_type, json_extract_string(body, '$.amount_refunded') AS amt
  FROM refund_feed WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
k AS (
  SELECT CASE WHEN regexp_full_match(rid, '[0-9]+') THEN TRY_CAST(rid AS BIGINT) END AS refund_id,
         {'r': received_at, 'o': feed_offset,
          'transaction_id': CASE WHEN regexp_full_match(tid, '[0-9]+') THEN TRY_CAST(tid AS BIGINT) END,
          'customer_id': CASE WHEN regexp_full_match(cid, '[0-9]+') THEN TRY_CAST(cid AS BIGINT) END,
          'reason': reason,
          'amount_refunded': TRY_CAST(round(CASE
               WHEN amt_type IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(amt AS DECIMAL(38,18))
               WHEN amt_type = 'VARCHAR' AND regexp_full_match(amt, '-?[0-9]+(\.[0-9]+)?')
                 THEN TRY_CAST(amt AS DECIMAL(38,18)) END, 2) AS DECIMAL(10,2)),
          'refund_date': CASE WHEN dt_type <> 'VARCHAR' THEN NULL
               WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(dt, '%Y-%m-%d %H:%M:%S')
               WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(dt, '%Y-%m-%d')
               WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                 THEN try_strptime(dt, '%Y-%m-%dT%H:%M:%SZ') END} AS v
  FROM d),
latest AS (SELECT refund_id, max(v) AS v FROM k WHERE refund_id IS NOT NULL GROUP BY refund_id)"""

REFUND_TABLE_SQL = f"""
WITH {_LATEST_REFUNDS_CTE}
SELECT refund_id, v.transaction_id, v.reason, v.amount_refunded, v.refund_date FROM latest
"""

CUSTOMER_REFUND_TOTALS_SQL = f"""
WITH {_LATEST_REFUNDS_CTE}
SELECT v.customer_id AS customer_id, count(*) AS refunds,
       CAST(sum(v.amount_refunded) AS DECIMAL(20,2)) AS total_refunded, max(v.refund_date) AS last_refund_date
FROM latest WHERE v.customer_id IS NOT NULL GROUP BY 1
"""

REFUND_UPSERT_SQL = f"""
WITH {_LATEST_REFUNDS_CTE}
SELECT t.refund_id, t.transaction_id, t.reason, t.amount_refunded, timezone('UTC', t.refund_date) AS refund_date
FROM refund_records t WHERE t.refund_id IS NULL OR t.refund_id NOT IN (SELECT refund_id FROM latest)
UNION ALL
SELECT refund_id, v.transaction_id, v.reason, v.amount_refunded, v.refund_date FROM latest
"""

REFUND_DOCUMENT_REJECTS_SQL = r"""
WITH f AS (SELECT feed_offset, body,
                  CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS o FROM refund_feed),
v AS (SELECT feed_offset, body, o, trim(json_extract_string(o, '$.refund_id')) AS rid,
             json_type(o, '$.amount_refunded') AS amt_type, json_extract_string(o, '$.amount_refunded') AS amt
      FROM f)
SELECT feed_offset,
       CASE WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'null_body'
            WHEN o IS NULL THEN 'not_json'
            WHEN rid IS NULL OR NOT regexp_full_match(rid, '[0-9]+') OR TRY_CAST(rid AS BIGINT) IS NULL
              THEN 'bad_refund_id'
            WHEN NOT coalesce(amt_type IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
                              OR (amt_type = 'VARCHAR' AND regexp_full_match(amt, '-?[0-9]+(\.[0-9]+)?')), false)
              THEN 'bad_amount'
       END AS reason
FROM v WHERE reason IS NOT NULL
"""
