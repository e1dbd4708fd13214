"""JSON payload decoding and encoding with Spark's built-in JSON functions.

Decoding is permissive and typed by field name: a missing, null or ill-typed
field becomes null while the other fields survive, extra keys are ignored, and
a value that is not a JSON object yields nulls throughout. Timestamps travel
as ``yyyy-MM-dd HH:mm:ss`` text in UTC; any other shape (ISO ``T``/``Z``,
``dd/MM/yyyy``, epoch numbers) decodes to null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.schema import READING_TYPES

WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
WIRE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


#: Only standard JSON: no single quotes, and text such as "NaN" is no number.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END = "end of text"


def json_text(text: Column) -> Column:
    """The text if it holds exactly one standard JSON value, else null.

    Spark's parsers stop after the first value and ignore what follows. Put
    into an array before a closing mark, the text must give one element.
    Repeated keys are legal; the last one counts.
    """
    framed = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{END}"]')), "array<string>", STRICT)
    return F.when((F.size(framed) == 2) & (F.element_at(framed, -1) == END), text)


def payload_text(value: Column) -> Column:
    """Message bytes read as JSON text; null if they are not UTF-8 or not one JSON value."""
    text = value.cast("string")
    return json_text(F.when(F.is_valid_utf8(text), text))


def is_empty(value: Column) -> Column:
    """Null or zero-length payload."""
    return value.isNull() | (F.length(value) == 0)


def object_keys(text: Column) -> Column:
    """Keys of the outermost JSON object; null when the text is not an object."""
    return F.json_object_keys(text)


def is_json_object(text: Column) -> Column:
    """True when the text is a JSON object, false otherwise (never null)."""
    return F.coalesce(object_keys(text).isNotNull(), F.lit(False))


def wire_time(text: Column, fmt: str = WIRE_TIME_FORMAT, pattern: str = WIRE_TIME_PATTERN) -> Column:
    """Strictly parse wire-format time text (session zone, pinned to UTC)."""
    return F.when(text.rlike(pattern), F.try_to_timestamp(text, F.lit(fmt)))


def _wire_type(dtype: T.DataType) -> T.DataType:
    # Timestamps are decoded as text and parsed strictly afterwards, so that
    # epoch numbers and other shapes do not slip through Spark's lenient parser.
    return T.StringType() if isinstance(dtype, T.TimestampType) else dtype


def decode_fields(text: Column, fields: Sequence[str], types: dict[str, T.DataType] = READING_TYPES) -> Column:
    """Struct of the named fields decoded from JSON text by name.

    Strings keep the text as sent (a JSON number in a string field gives its
    digits); floats are 32-bit; integers reject fractions; timestamps follow
    :func:`wire_time`. Non-object values give a struct of nulls.
    """
    schema = T.StructType([T.StructField(n, _wire_type(types[n]), True) for n in fields])
    return F.from_json(text, schema, STRICT)


def typed_fields(parsed: Column, fields: Sequence[str], types: dict[str, T.DataType] = READING_TYPES) -> list[Column]:
    """Columns of a struct made by :func:`decode_fields`, with times parsed; numbers beyond 32 bits are null."""
    out = []
    for n in fields:
        c = parsed.getField(n)
        if isinstance(types[n], T.TimestampType):
            c = wire_time(c)
        elif isinstance(types[n], T.FloatType):
            c = F.when(F.abs(c) < float("inf"), c)
        out.append(c.alias(n))
    return out


def encode_record(fields: Sequence[str], types: dict[str, T.DataType] = READING_TYPES) -> Column:
    """UTF-8 JSON bytes of the named columns; nulls kept, times as wire text."""
    cols = []
    for n in fields:
        c = F.col(n)
        if isinstance(types[n], T.TimestampType):
            c = F.date_format(c, WIRE_TIME_FORMAT)
        cols.append(c.alias(n))
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).cast("binary")
