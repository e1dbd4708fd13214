"""Archive without drivers' names and licence numbers, one driver's readings still linkable."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.schema import ARCHIVE_COLUMNS

#: Bytes that SHA-256 works through at once.
HASH_BLOCK = 64


def keyed_digest(text: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of a text in lower-case hex. Without the secret no guess at the text can be tested."""
    key = (hashlib.sha256(secret).digest() if len(secret) > HASH_BLOCK else secret).ljust(HASH_BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ mask for b in key)) for mask in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def pseudonymised(archive: DataFrame, secret: bytes) -> DataFrame:
    """Every reading with ``driver``, a pseudonym of the licence number, in place of name and licence.

    The same secret gives the same pseudonyms, also for later readings. A null
    licence has none. The secret is part of the query plan, so keep plans and
    event logs as closed as the secret itself.
    """
    kept = [c for c in ARCHIVE_COLUMNS if c not in ("id", "owner_name", "driving_license_number")]
    return archive.select("id", keyed_digest(F.col("driving_license_number"), secret).alias("driver"), *kept)
