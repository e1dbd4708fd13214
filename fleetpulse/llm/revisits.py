"""Web-archive revisits: find the capture that a "not modified" record stands for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a "not modified" answer may bring up to date; the others come from the full response.
PERMITTED = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]
#: Captures of one address in one such span are ordered by one task, and spans are then chained.
SPAN_SECONDS = 3600


def canonical_url(url: Column | str) -> Column:
    """The address two captures are compared by.

    Lower-case host without ``www.``, no scheme, default port, fragment,
    session parameter or closing slash, and parameters in order.
    """
    url = F.trim(F.col(url) if isinstance(url, str) else url)
    bare = F.regexp_replace(F.regexp_replace(url, r"#.*$", ""), r"(?i)^[a-z][a-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    parameters = F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~F.lower(p).rlike(r"^(phpsessid|jsessionid|sid)="))
    query = F.array_join(F.array_sort(parameters), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give every revisit record the latest earlier full response of its address.

    ``records`` has ``record_id``, ``url``, ``captured_at``, ``record_type``
    (``response`` or ``revisit``), ``status``, ``payload_digest`` and
    ``headers`` (a map with lower-case names); other columns are left out.

    Returns every revisit with ``record_id``, ``url``, ``captured_at``,
    ``refers_to`` (record_id of the response), ``outcome`` and ``headers``:

    * ``resolved``: the validators agree (entity tag, else modification date,
      else payload digest). The headers are the response's, with those that a
      "not modified" answer may change taken from the revisit.
    * ``changed``: there is an earlier response, but a validator differs.
    * ``missing``: there is no earlier full response.

    Of responses captured at the same moment the one with the largest id
    counts, and a response at the revisit's own moment counts as earlier.
    Revisits without an address or a time are ``missing``. A repeated revisit is
    returned as often as it occurs.
    """
    full = (F.col("record_type") == "response") & (F.coalesce("status", F.lit(0)) == 200)
    capture = F.struct("captured_at", "record_id", "headers", "payload_digest")
    rows = records.select(
        "record_id", "url", "captured_at", "record_type", "headers", "payload_digest", canonical_url("url").alias("address"),
        F.when(full, capture).alias("response"), F.floor(F.col("captured_at").cast("double") / SPAN_SECONDS).alias("span"),
    )
    known = rows.where("address is not null and captured_at is not null and (response is not null or record_type = 'revisit')")
    # Within a span the latest response so far; before it the last one of an earlier span.
    spans = known.where("response is not null").groupBy("address", "span").agg(F.max_by("response", F.struct("captured_at", "record_id")).alias("last"))
    others = known.where("response is null").select("address", "span").distinct()
    starts = spans.union(others.withColumn("last", F.lit(None).cast(capture_type(rows))))
    starts = starts.groupBy("address", "span").agg(F.max_by("last", F.struct("last.captured_at", "last.record_id")).alias("last"))
    chain = Window.partitionBy("address").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = starts.withColumn("carried", F.last("last", ignorenulls=True).over(chain)).drop("last")
    order = Window.partitionBy("address", "span").orderBy("captured_at", F.col("response").isNull(), "record_id").rowsBetween(Window.unboundedPreceding, 0)
    found = known.withColumn("near", F.last("response", ignorenulls=True).over(order)).where("record_type = 'revisit'")
    found = found.join(carried, ["address", "span"], "left").withColumn("origin", F.coalesce("near", "carried"))
    lost = rows.where("record_type = 'revisit' and (address is null or captured_at is null)").withColumn("origin", F.lit(None).cast(capture_type(rows)))
    columns = ["record_id", "url", "captured_at", "headers", "payload_digest", "origin"]
    return found.select(columns).union(lost.select(columns)).select("record_id", "url", "captured_at", F.col("origin.record_id").alias("refers_to"), outcome().alias("outcome"), merged_headers().alias("headers"))


def capture_type(rows: DataFrame):
    return rows.schema["response"].dataType


def outcome() -> Column:
    """Compare the first validator that both captures have."""
    pairs = [(F.element_at("headers", n), F.element_at("origin.headers", n)) for n in ("etag", "last-modified")]
    tag = lambda c: F.regexp_replace(c, "^W/", "")
    same = F.coalesce(*[tag(a) == tag(b) for a, b in pairs], F.col("payload_digest") == F.col("origin.payload_digest"), F.lit(True))
    return F.when(F.col("origin").isNull(), "missing").when(same, "resolved").otherwise("changed")


def merged_headers() -> Column:
    """The response's headers, with the permitted ones of the revisit in their place."""
    empty = F.create_map().cast("map<string,string>")
    allowed = F.map_filter(F.coalesce("headers", empty), lambda k, v: k.isin(PERMITTED) & v.isNotNull())
    kept = F.map_filter(F.coalesce("origin.headers", empty), lambda k, _: ~F.array_contains(F.map_keys(allowed), k))
    return F.when(outcome() == "resolved", F.map_concat(kept, allowed)).otherwise(F.col("headers"))
