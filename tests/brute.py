"""Plain-Python restatements of the decoding rules, used as brute-force checks."""

from __future__ import annotations

import datetime as dt
import json
import re

import numpy as np
import pyarrow.parquet as pq

from fleetpulse.schema import READING_TYPES, TOPIC_FIELDS
from pyspark.sql import types as T

WIRE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def load(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def parse_object(value: bytes | None):
    if value is None or len(value) == 0:
        return None
    try:
        obj = json.loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None
    return obj if isinstance(obj, dict) else None


def wire_time(v):
    if isinstance(v, str) and WIRE.fullmatch(v):
        try:
            return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    return None


def typed(v, dtype):
    if v is None:
        return None
    if isinstance(dtype, T.FloatType):
        if isinstance(v, bool) or not isinstance(v, (int, float)):
            return None
        return float(np.float32(v))
    if isinstance(dtype, T.IntegerType):
        if isinstance(v, bool) or not isinstance(v, int) or not (-2**31 <= v < 2**31):
            return None
        return v
    if isinstance(dtype, T.TimestampType):
        return wire_time(v)
    if isinstance(v, str):
        return v
    return json.dumps(v)


def decode(value: bytes | None, fields) -> dict | None:
    obj = parse_object(value)
    if obj is None:
        return None
    return {f: typed(obj.get(f), READING_TYPES[f]) for f in fields}


def topic_rows(folder: str, topic: str, fields=None) -> list[dict]:
    fields = fields or TOPIC_FIELDS[topic]
    out = []
    for m in load(folder, "topic_messages"):
        if m["topic"] != topic:
            continue
        d = decode(m["value"], fields) or {f: None for f in fields}
        d["partition"], d["offset"] = m["partition"], m["offset"]
        out.append(d)
    return out


def window_start(t: dt.datetime, width: int) -> dt.datetime:
    epoch = int(t.replace(tzinfo=dt.timezone.utc).timestamp())
    return dt.datetime.fromtimestamp(epoch - epoch % width, dt.timezone.utc).replace(tzinfo=None)


def mean(xs):
    xs = [x for x in xs if x is not None]
    return sum(xs) / len(xs) if xs else None


def windowed(rows: list[dict], width: int, delay: int | None, measures: dict, keys=()) -> list[tuple]:
    """Closed windows (end <= max time - delay) of rows, measures as name -> fn(rows)."""
    rows = [r for r in rows if r["timestamp"] is not None]
    if not rows:
        return []
    cut = None if delay is None else max(r["timestamp"] for r in rows) - dt.timedelta(seconds=delay)
    groups: dict = {}
    for r in rows:
        s = window_start(r["timestamp"], width)
        groups.setdefault((*[r[k] for k in keys], s), []).append(r)
    out = []
    for key, rs in groups.items():
        s = key[-1]
        e = s + dt.timedelta(seconds=width)
        if cut is not None and e > cut:
            continue
        out.append((*key[:-1], s, e, *[fn(rs) for fn in measures.values()]))
    return out
