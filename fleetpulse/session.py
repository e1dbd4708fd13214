"""Session settings and the shared work folder jobs write to."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Wire timestamps carry no zone and are defined as UTC; Spark parses and
    formats them in the session zone, so every reader calls this first.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def settings(spark: SparkSession, **values: str) -> Iterator[None]:
    """Use other ``spark.sql`` settings for a while; ``__`` stands for the dots in a name."""
    names = {f"spark.sql.{name.replace('__', '.')}": value for name, value in values.items()}
    before = {name: spark.conf.get(name, None) for name in names}
    try:
        for name, value in names.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs keep stream checkpoints, sinks and logs below it when the caller does
    not name locations. It must be storage every executor can reach. Only in
    local mode, where one machine does all the work, may it be left unset; the
    warehouse folder then serves.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_fleetpulse_work"
    if not path:
        raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/fleetpulse/{job}/{uuid.uuid4().hex}"
