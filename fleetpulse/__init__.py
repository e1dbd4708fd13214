"""fleetpulse: vehicle-telemetry analytics on Apache Spark.

Readings travel as JSON messages on topics, are archived to a table and are
reported on at several grains (whole table, id slices, vehicles, days, event-time
windows). Every measure is defined once as Spark column expressions and reused
by batch jobs and Structured Streaming queries alike.

Layout:

* ``functions``  column-expression building blocks (predicates, JSON codecs, parsers)
* ``sources``    readers for archive tables, topic logs and JDBC
* ``operators``  DataFrame -> DataFrame transformations (reports, audits, refunds, ...)
* ``streaming``  watermarked streaming aggregations and their runner
* ``plans``      runnable jobs taking ``(spark, tables_dir)``, with sinks and logs
"""

__version__ = "0.1.0"
