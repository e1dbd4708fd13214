"""Parquet tables kept one file (or folder) per name below a folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fleetpulse.session import ensure_utc


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; filters and projections reach the scan."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def read_archive(spark: SparkSession, folder: str | DataFrame) -> DataFrame:
    """The archived readings (``id`` plus the 16 reading columns).

    ``folder`` may be the archive itself, such as a database table read with
    :func:`fleetpulse.sources.jdbc.jdbc_scan`. So may the ``tables_dir`` of every
    job that reads nothing but the archive.
    """
    if isinstance(folder, DataFrame):
        ensure_utc(spark)
        return folder
    return read_table(spark, folder, "telemetry_archive")


def read_if_present(spark: SparkSession, path: str, schema=None, text: bool = False) -> DataFrame | None:
    """Read a folder of Parquet files (or text lines), or None if nothing was written there yet.

    Any other failure, such as a corrupt or unreachable file, is raised.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.text(path) if text else reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
