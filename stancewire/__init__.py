"""stancewire: stance analytics for threaded discussion forums on Apache Spark.

Batch and Structured Streaming jobs share one set of DataFrame operators:

* ``sources``   - declared schemas, readers for landed feeds, topic records and
  streams, and the idempotent sinks (JSON-lines publishing, keyed upserts).
* ``functions`` - column expressions: tokens, stop words, Porter stems, event
  time, preview extraction, prompts and arg-max decoding.
* ``operators`` - ``DataFrame -> DataFrame`` steps: latest landing per key,
  community and relevance filters, thread joins, hourly aggregation, reports,
  evaluation and approximate monitors.
* ``plans``     - the named jobs, each a function of ``(spark, tables_root)``.
* ``streaming`` - the long-running jobs: ingestion and the live hourly counts.
"""

__version__ = "0.1.0"
