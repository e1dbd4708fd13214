"""Runnable jobs. Each takes ``(spark, tables_dir)`` plus optional locations.

``tables_dir`` holds the input tables as ``<name>.parquet``. Outputs, stream
checkpoints and timing logs go where the caller says; when not given they go
to a fresh folder below the session's ``spark.checkpoint.dir``.
"""
