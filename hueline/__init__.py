"""hueline: colour-event enrichment on Apache Spark.

Click-like "colour" events arrive as JSON text from landing files, a search
index and a message stream. hueline validates them, normalises their
timestamps to UTC instants, removes repeated events, joins them to a user
dimension (a table, or replies of a user lookup service) and appends stamped
rows to an analytics table -- in batch with DataFrames and Spark SQL, and
continuously with Structured Streaming.

Subpackages:

- ``functions``: column expressions (strict JSON, ISO-8601 instants, stamps).
- ``operators``: DataFrame -> DataFrame steps (projection, validation,
  deduplication, joins, reports).
- ``sources`` / ``sinks``: connectors (text landing files with line numbers,
  a search index, a relational user table, analytics tables).
- ``plans``: end-to-end batch jobs and named queries over a folder of tables.
- ``streaming``: Structured Streaming jobs and their micro-batch rules.
"""

__version__ = "0.1.0"
