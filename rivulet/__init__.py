"""rivulet: batch and streaming data jobs for a shop's event, order and change-data feeds,
written as Spark DataFrame / SQL / Structured Streaming plans.

Subpackages:

- ``sources``   readers and writers: Parquet tables, line files, topic archives, JDBC, text/CSV sinks
- ``functions`` column-level parsers and formatters (order lines, CSV rows, ticks, JSON messages, keys)
- ``operators`` reusable DataFrame operators (lookups, event-time audit, running counts, cells, placement)
- ``plans``     the jobs themselves, each a function ``(spark, root, **params) -> DataFrame``
- ``streaming`` Structured Streaming forms of the jobs, with checkpoints and replay-safe sinks
"""

__version__ = "0.1.0"
