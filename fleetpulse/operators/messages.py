"""Topic messages: decoding, validation, routing and topic-health reports.

All functions take a DataFrame of Kafka-shaped rows (topic, partition,
offset, timestamp, value, ...) and work the same on a batch log or a stream,
except the reports that aggregate without a watermark (batch only).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.functions import json_codec as J
from fleetpulse.schema import NARROW_ROUTES, PRODUCER_ROUTES, READING_NAMES, READING_TYPES, TOPIC_FIELDS


def decode_topic(messages: DataFrame, fields: Sequence[str], keep: Sequence[str] = ("partition", "offset"),
                 flag: str | None = None) -> DataFrame:
    """Typed reading columns decoded from each message value, by field name.

    A value that is not a JSON object gives nulls in every field; with
    ``flag`` set, a boolean column of that name tells which rows were objects.
    """
    text = J.payload_text(F.col("value"))
    staged = messages.select(*keep, text.alias("_text")).select(
        *keep, J.is_json_object(F.col("_text")).alias("_obj"), J.decode_fields(F.col("_text"), fields).alias("_p")
    )
    cols = [F.when(F.col("_obj"), c).alias(n) for c, n in zip(J.typed_fields(F.col("_p"), fields), fields)]
    flags = [F.col("_obj").alias(flag)] if flag else []
    return staged.select(*keep, *flags, *cols)


def decode_database_topic(messages: DataFrame, topic: str = "database") -> DataFrame:
    """Every message of the full-reading topic, decoded, with ``is_object``."""
    return decode_topic(messages.filter(F.col("topic") == topic), READING_NAMES, flag="is_object")


def classify_readings(messages: DataFrame, required: Sequence[str] = READING_NAMES) -> DataFrame:
    """Messages with ``reason`` (null when acceptable) and ``missing`` keys.

    Reasons, first that applies: empty (null or zero bytes), not_json, not_object,
    missing_keys (an object lacking required keys; explicit nulls count as present).
    """
    text = J.payload_text(F.col("value"))
    keys = J.object_keys(text)
    required_arr = F.array(*[F.lit(k) for k in required])
    absent = F.array_except(required_arr, F.coalesce(keys, F.array().cast("array<string>")))
    reason = (
        F.when(J.is_empty(F.col("value")), F.lit("empty"))
        .when(keys.isNotNull(), F.when(F.size(absent) > 0, F.lit("missing_keys")))
        .when(text.isNull(), F.lit("not_json"))
        .otherwise(F.lit("not_object"))
    )
    return messages.withColumn("reason", reason).withColumn(
        "missing", F.when(F.col("reason") == "missing_keys", absent).otherwise(F.array().cast("array<string>"))
    )


def database_topic_rejects(messages: DataFrame, topic: str = "database", with_value: bool = False) -> DataFrame:
    """Messages the archiver refuses, with reason and lacking keys."""
    cols = ["partition", "offset", "reason", "missing", *(["value"] if with_value else [])]
    return classify_readings(messages.filter(F.col("topic") == topic)).filter(F.col("reason").isNotNull()).select(*cols)


def accepted_readings(messages: DataFrame, topic: str = "database") -> DataFrame:
    """Decoded readings of acceptable messages (objects holding all 16 keys)."""
    ok = classify_readings(messages.filter(F.col("topic") == topic)).filter(F.col("reason").isNull())
    return decode_topic(ok, READING_NAMES, keep=("topic", "partition", "offset"))


def route(readings: DataFrame, routes: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One message per (reading, route) holding exactly the route's fields.

    A single projection builds every route's JSON and ``inline`` fans them
    out, so the input is scanned once whatever the number of routes.
    """
    entries = [
        F.struct(F.lit(r).alias("topic"), J.encode_record(TOPIC_FIELDS[r]).alias("value")) for r in routes
    ]
    return readings.select(*keep, F.inline(F.array(*entries)))


def route_readings(archive: DataFrame, routes: Sequence[str] = PRODUCER_ROUTES) -> DataFrame:
    """Archive rows replayed as JSON messages on the producer's topics."""
    out = route(archive.withColumnRenamed("id", "source_id"), routes, keep=("source_id",))
    return out.select("topic", "source_id", "value")


def fanout_readings(decoded: DataFrame, routes: Sequence[str] = NARROW_ROUTES) -> DataFrame:
    """Narrow-topic messages derived from decoded full readings."""
    src = decoded.withColumnRenamed("partition", "source_partition").withColumnRenamed("offset", "source_offset")
    return route(src, routes, keep=("source_partition", "source_offset"))


def missing_messages(messages: DataFrame, topic: str = "database", routes: Sequence[str] = NARROW_ROUTES) -> DataFrame:
    """Messages that full readings should have put on a derived topic, but that are not there.

    A message is there if one on its topic has the same decoded values. Repeated
    values give one row, which names the first full reading (partition, then
    offset). Both sides are brought to one JSON form, counted in a single pass.
    """
    fields = sorted({f for r in routes for f in TOPIC_FIELDS[r]})
    read = decode_topic(messages.filter(F.col("topic").isin(topic, *routes)), fields, keep=("topic", "partition", "offset"), flag="_obj")
    # Zero has two signs, which are equal but written differently.
    signless = {f: F.when(F.col(f) == 0, F.lit(0.0).cast("float")).otherwise(F.col(f))
                for f in fields if isinstance(READING_TYPES[f], T.FloatType)}
    entries = [F.when(F.col("topic").isin(topic, r), F.struct(F.lit(r).alias("route"), J.encode_record(TOPIC_FIELDS[r]).alias("value")))
               for r in routes]
    full = F.col("topic") == topic
    sent = read.filter("_obj").withColumns(signless).select(
        F.when(full, F.struct("partition", "offset")).alias("source"), F.inline(F.array_compact(F.array(*entries))))
    values = sent.groupBy("route", "value").agg(F.min("source").alias("source"), F.count_if(F.col("source").isNull()).alias("there"))
    return values.filter("there = 0").select(F.col("route").alias("topic"), "source.partition", "source.offset", "value")


def topic_partition_summary(messages: DataFrame) -> DataFrame:
    """Counts, offset range and holes, null values and broker time range per partition."""
    return (
        messages.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
            F.min("timestamp").alias("first_broker_time"), F.max("timestamp").alias("last_broker_time"),
        )
        .select("topic", "partition", "messages", "min_offset", "max_offset",
                (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing_offsets"),
                "null_values", "first_broker_time", "last_broker_time")
    )


_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _field_ok(v: Column, vtype: Column, dtype: T.DataType) -> Column:
    """A field (VARIANT ``v`` of JSON type ``vtype``) is JSON null or of the field's type."""
    number = vtype.isin(*_NUMBER_TYPES) | vtype.startswith("DECIMAL")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        typed = number
    elif isinstance(dtype, (T.IntegerType, T.LongType)):
        d = F.try_variant_get(v, "$", "decimal(38,18)")
        typed = number & (d == F.floor(d))
    elif isinstance(dtype, T.TimestampType):
        typed = (vtype == "STRING") & J.wire_time(F.try_variant_get(v, "$", "string")).isNotNull()
    else:
        typed = vtype == "STRING"
    return F.coalesce((vtype == "VOID") | typed, F.lit(False))


def topic_validation_summary(messages: DataFrame, topic_fields: dict[str, Sequence[str]] = TOPIC_FIELDS) -> DataFrame:
    """Per topic: messages, empty, not_object, missing_fields, bad_time and clean counts.

    One ``from_json`` pass decodes every reading field as a VARIANT, which
    keeps each value's JSON type, and tells objects from other values: a key that is absent decodes to SQL null, an
    explicit null to a VARIANT of type ``VOID``. Types are taken once per
    field in their own projection; per-topic verdicts combine the resulting
    booleans.
    """
    text = J.payload_text(F.col("value"))
    fields = sorted({f for fs in topic_fields.values() for f in fs})
    # With every field a VARIANT no value can be ill-typed, so the corrupt-record
    # column is set exactly for text that is not a JSON object: one parse
    # answers both "is it an object" and "what does each field hold".
    schema = T.StructType([*(T.StructField(f, T.VariantType()) for f in fields),
                           T.StructField("_corrupt", T.StringType())])
    parsed = F.from_json(F.col("_t"), schema, J.STRICT | {"columnNameOfCorruptRecord": "_corrupt"})
    staged = messages.select("topic", F.col("value"), text.alias("_t")).select(
        "topic", J.is_empty(F.col("value")).alias("_empty"), parsed.alias("_p"),
    ).withColumn("_obj", F.coalesce(F.col("_p").isNotNull() & F.col("_p._corrupt").isNull(), F.lit(False)))
    typed = staged.select(
        "topic", "_empty", "_obj",
        *[c for f in fields for c in (F.col("_p").getField(f).alias(f"_f_{f}"),
                                      F.schema_of_variant(F.col("_p").getField(f)).alias(f"_ty_{f}"))],
    )
    checked = typed.select(
        "topic", "_empty", "_obj",
        *[F.col(f"_f_{f}").isNotNull().alias(f"_has_{f}") for f in fields],
        *[_field_ok(F.col(f"_f_{f}"), F.col(f"_ty_{f}"), READING_TYPES[f]).alias(f"_ok_{f}") for f in fields],
        F.coalesce((F.col("_ty_timestamp") == "STRING") & J.wire_time(
            F.try_variant_get("_f_timestamp", "$", "string")).isNotNull(), F.lit(False)).alias("_good_time"),
    )
    obj = F.col("_obj")
    missing = F.lit(False)
    all_ok = F.lit(True)
    for t, fs in topic_fields.items():
        on_t = F.col("topic") == F.lit(t)
        has_all = F.lit(True)
        ok = F.lit(True)
        for f in fs:
            has_all = has_all & F.col(f"_has_{f}")
            ok = ok & F.col(f"_ok_{f}")
        missing = F.when(on_t, ~has_all).otherwise(missing)
        all_ok = F.when(on_t, ok).otherwise(all_ok)
    bad_time = obj & ~F.col("_good_time")
    return checked.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_empty")).alias("empty"),
        F.count_if(~F.col("_empty") & ~obj).alias("not_object"),
        F.count_if(obj & missing).alias("missing_fields"),
        F.count_if(bad_time).alias("bad_time"),
        F.count_if(obj & ~missing & all_ok & ~bad_time).alias("clean"),
    )


def event_times(messages: DataFrame) -> DataFrame:
    """Messages with ``event_time`` decoded from their value's timestamp field."""
    text = J.payload_text(F.col("value"))
    parsed = F.from_json(text, T.StructType([T.StructField("timestamp", T.StringType())]))
    return messages.withColumn("event_time", J.wire_time(parsed.getField("timestamp")))


def message_lateness(messages: DataFrame, delay_seconds: float = 5.0) -> DataFrame:
    """How far broker arrival trails event time, per topic and event hour."""
    late = (F.unix_micros("timestamp") - F.unix_micros("event_time")).cast("double") / F.lit(1e6)
    return (
        event_times(messages).filter(F.col("event_time").isNotNull())
        .withColumn("lateness", late)
        .groupBy("topic", F.date_trunc("hour", "event_time").alias("event_hour"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("lateness") > F.lit(delay_seconds)).alias("late_over_5s"),
            F.max("lateness").alias("max_lateness_seconds"),
            F.avg("lateness").alias("mean_lateness_seconds"),
        )
    )


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Values sent more than once on a topic, with the first copy's position.

    A first pass counts a 64-bit hash of (topic, value), so only 8-byte keys
    cross the shuffle; the exact grouping on the full value then runs on the
    candidate messages alone (AQE broadcasts the candidate hashes when their
    measured size allows). A value resent very many times aggregates
    map-side like any other key.
    """
    sent = messages.filter(F.col("value").isNotNull() & (F.length("value") > 0)).select(
        "topic", "partition", "offset", "value", F.xxhash64("topic", "value").alias("_h"))
    candidates = sent.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("_h")
    return (
        sent.join(candidates, "_h", "left_semi")
        .groupBy("topic", "value")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("partition", "offset")).alias("first"))
        .filter(F.col("copies") > 1)
        .select("topic", "value", "copies", F.col("first.partition").alias("first_partition"),
                F.col("first.offset").alias("first_offset"))
    )


# DuckDB statements stating what the topic reports return (view topic_messages).
TOPIC_PARTITION_SUMMARY_SQL = """
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       timezone('UTC', min("timestamp")) AS first_broker_time, timezone('UTC', max("timestamp")) AS last_broker_time
FROM topic_messages GROUP BY 1, 2
"""

DUPLICATE_MESSAGES_SQL = """
SELECT topic, value, count(*) AS copies, min({'p': "partition", 'o': "offset"}).p AS first_partition,
       min({'p': "partition", 'o': "offset"}).o AS first_offset
FROM topic_messages WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY topic, value HAVING count(*) > 1
"""

MESSAGE_LATENESS_SQL = r"""
WITH m AS (SELECT topic, timezone('UTC', "timestamp") AS broker, try(decode(value)) AS t FROM topic_messages),
j AS (SELECT topic, broker,
             CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' AND json_type(t, '$.timestamp') = 'VARCHAR'
                  THEN json_extract_string(t, '$.timestamp') END AS ts FROM m),
e AS (SELECT topic, broker,
             CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(ts, '%Y-%m-%d %H:%M:%S') END AS ev FROM j),
l AS (SELECT topic, ev, (epoch_us(broker) - epoch_us(ev)) / 1e6 AS lateness FROM e WHERE ev IS NOT NULL)
SELECT topic, date_trunc('hour', ev) AS event_hour, count(*) AS messages,
       count(*) FILTER (WHERE lateness > 5) AS late_over_5s, max(lateness) AS max_lateness_seconds,
       avg(lateness) AS mean_lateness_seconds
FROM l GROUP BY 1, 2
"""


def _decode_field_sql(name: str, dtype: T.DataType) -> str:
    path = f"'$.{name}'"
    kind = f"json_type(t, {path})"
    if isinstance(dtype, T.FloatType):
        expr = (f"CASE WHEN {kind} IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
                f"THEN TRY_CAST(json_extract_string(t, {path}) AS FLOAT) END")
    elif isinstance(dtype, T.IntegerType):
        expr = (f"CASE WHEN {kind} IN ('UBIGINT', 'BIGINT') "
                f"THEN TRY_CAST(json_extract_string(t, {path}) AS INTEGER) END")
    elif isinstance(dtype, T.TimestampType):
        expr = (f"CASE WHEN {kind} = 'VARCHAR' AND regexp_full_match(json_extract_string(t, {path}), "
                f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
                f"THEN try_strptime(json_extract_string(t, {path}), '%Y-%m-%d %H:%M:%S') END")
    else:
        expr = (f"CASE WHEN {kind} = 'VARCHAR' THEN json_extract_string(t, {path}) "
                f"WHEN {kind} <> 'NULL' THEN CAST(json_extract(t, {path}) AS VARCHAR) END")
    return f"{expr} AS {name}"


# DuckDB statements for the full-reading topic (view topic_messages), generated from the reading schema.
DECODE_DATABASE_TOPIC_SQL = (
    "WITH m AS (SELECT \"partition\", \"offset\", try(decode(value)) AS t FROM topic_messages\n"
    "           WHERE topic = 'database'),\n"
    "v AS (SELECT \"partition\", \"offset\", CASE WHEN json_valid(t) THEN t END AS t FROM m),\n"
    "o AS (SELECT \"partition\", \"offset\", coalesce(json_type(t) = 'OBJECT', false) AS is_object,\n"
    "      CASE WHEN json_type(t) = 'OBJECT' THEN t END AS t FROM v)\n"
    "SELECT \"partition\", \"offset\", is_object,\n  "
    + ",\n  ".join(_decode_field_sql(n, READING_TYPES[n]) for n in READING_NAMES)
    + "\nFROM o"
)

DATABASE_TOPIC_REJECTS_SQL = (
    "WITH m AS (SELECT \"partition\", \"offset\", value, try(decode(value)) AS t FROM topic_messages "
    "WHERE topic = 'database'),\n"
    "v AS (SELECT \"partition\", \"offset\", value, CASE WHEN json_valid(t) THEN t END AS j FROM m),\n"
    "w AS (SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o FROM v),\n"
    "c AS (SELECT \"partition\", \"offset\",\n"
    "  CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'\n"
    "       WHEN j IS NULL THEN 'not_json'\n"
    "       WHEN o IS NULL THEN 'not_object'\n"
    "       WHEN len(list_filter([" + ", ".join(f"'{n}'" for n in READING_NAMES)
    + "], lambda k: NOT list_contains(json_keys(o), k))) > 0\n"
    "         THEN 'missing_keys' END AS reason,\n"
    "  list_filter([" + ", ".join(f"'{n}'" for n in READING_NAMES)
    + "], lambda k: NOT list_contains(json_keys(o), k)) AS missing\n"
    "  FROM w)\n"
    "SELECT \"partition\", \"offset\", reason, CASE WHEN reason = 'missing_keys' THEN missing ELSE [] END AS missing\n"
    "FROM c WHERE reason IS NOT NULL"
)


def _field_ok_sql(name: str, dtype: T.DataType) -> str:
    path = f"'$.{name}'"
    kind = f"json_type(o, {path})"
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return f"{kind} IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')"
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        value = f"TRY_CAST(json_extract_string(o, {path}) AS DOUBLE)"
        return f"({kind} IN ('UBIGINT', 'BIGINT', 'NULL') OR ({kind} = 'DOUBLE' AND {value} = floor({value})))"
    return f"{kind} IN ('VARCHAR', 'NULL')"


def _lacks_sql(fields) -> str:
    names = ", ".join(f"'{f}'" for f in fields)
    return f"len(list_filter([{names}], lambda k: NOT list_contains(json_keys(o), k))) > 0"


def _topic_case_sql(value) -> str:
    whens = " ".join(f"WHEN '{t}' THEN {value(t, fs)}" for t, fs in TOPIC_FIELDS.items())
    return f"CASE topic {whens} END"


TOPIC_VALIDATION_SUMMARY_SQL = (
    "WITH m AS (SELECT topic, value, try(decode(value)) AS t FROM topic_messages),\n"
    "v AS (SELECT topic, value, CASE WHEN json_valid(t) THEN t END AS j FROM m),\n"
    "w AS (SELECT topic, value, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o FROM v),\n"
    "c AS (SELECT topic, value IS NULL OR octet_length(value) = 0 AS empty, o IS NOT NULL AS obj,\n"
    "  coalesce(" + _topic_case_sql(lambda t, fs: _lacks_sql(fs)) + ", false) AS missing,\n"
    "  coalesce(json_type(o, '$.timestamp') = 'VARCHAR' AND regexp_full_match(json_extract_string(o, '$.timestamp'), "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND "
    "try_strptime(json_extract_string(o, '$.timestamp'), '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS good_time,\n"
    "  coalesce(" + _topic_case_sql(lambda t, fs: "(" + " AND ".join(
        _field_ok_sql(f, READING_TYPES[f]) for f in fs) + ")") + ", false) AS all_ok\n"
    "  FROM w)\n"
    "SELECT topic, count(*) AS messages, count(*) FILTER (WHERE empty) AS empty,\n"
    "       count(*) FILTER (WHERE NOT empty AND NOT obj) AS not_object,\n"
    "       count(*) FILTER (WHERE obj AND missing) AS missing_fields,\n"
    "       count(*) FILTER (WHERE obj AND NOT good_time) AS bad_time,\n"
    "       count(*) FILTER (WHERE obj AND NOT missing AND all_ok AND good_time) AS clean\n"
    "FROM c GROUP BY topic"
)
