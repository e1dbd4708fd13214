"""Helpers shared by the jobs: output locations and timing logs."""

from __future__ import annotations

import io
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetpulse.session import run_dir


def locations(spark: SparkSession, job: str, **given: str | None) -> dict[str, str]:
    """Fill unset locations with sub-folders of one fresh run folder."""
    base = None
    out = {}
    for k, v in given.items():
        if v is None:
            base = base or run_dir(spark, job)
            v = f"{base}/{k}"
        out[k] = v
    return out


def add_file(spark: SparkSession, content: bytes, folder: str, kind: str) -> None:
    """Add a small file to a folder on any storage that Spark reaches, without a Spark job.

    It is written under a hidden name and then renamed, so readers see all of it or nothing.
    """
    path, name = spark._jvm.org.apache.hadoop.fs.Path, f"part-{uuid.uuid4().hex}.{kind}"
    hidden = path(f"{folder}/_{name}")
    storage = hidden.getFileSystem(spark._jsc.hadoopConfiguration())
    stream = storage.create(hidden, False)
    stream.write(content)
    stream.close()
    if not storage.rename(hidden, path(f"{folder}/{name}")):
        raise OSError(f"cannot rename {hidden} to {name}")


def add_parquet_file(spark: SparkSession, rows: list[dict], schema: str, folder: str) -> None:
    """Add a few rows to a folder of Parquet files, as one file."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyspark.sql.pandas.types import to_arrow_schema

    content = io.BytesIO()
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema))), content)
    add_file(spark, content.getvalue(), folder, "parquet")


def append_lines(spark: SparkSession, lines: list[str], log_dir: str) -> None:
    """Append a few text lines to a log folder (one new file per call)."""
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.mode("append").text(log_dir)


def append_line_frame(lines: DataFrame, log_dir: str) -> None:
    """Append a DataFrame of ``value`` lines to a log folder, written by the executors."""
    lines.select("value").write.mode("append").text(log_dir)
