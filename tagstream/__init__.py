"""tagstream: storefront session events and a product changelog, processed with Spark.

The library selects product-lookup events from a session log, pulls product and
session ids out of loosely formatted metadata, keeps a product table up to date
from a changelog of upserts and tombstones, and gives each lookup the tags its
product carried at that moment.  It reads and writes keyed, Avro-framed logs,
runs the same jobs in batch and with Structured Streaming, and resumes from
checkpoints.

Layout:

* ``functions``  column expressions (trimming, the event-type test, metadata
  extraction, Avro encoding as SQL expressions)
* ``sources``    table readers with fixed schemas and the wire-frame decoder
* ``operators``  DataFrame -> DataFrame building blocks (changelog, as-of join,
  ordered scans, analytics)
* ``streaming``  Structured Streaming jobs and sinks
* ``plans``      the named jobs, each a function of ``(spark, table_dir)``
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
