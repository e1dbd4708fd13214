"""Embedding vectors as whole numbers, so that scores and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A component becomes the floor of so many times its value.
SCALE = 256
#: Components lie below this, so that sums over a vector stay exact. Larger ones count as not finite.
LARGEST = 1 << 15


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers below ``LARGEST``."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))


def whole_components(vector: str) -> Column:
    """The components times ``SCALE``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of lists of ``width`` numbers as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)
