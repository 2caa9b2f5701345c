"""sparkferry: ingest, clean and publish tables with Spark.

The library moves data between relational databases, file shares and dated
search indexes, and prepares it on the way:

* ``sources``   – JDBC readers, file-share listing/ingest/export/copy/purge,
  CSV parsing and publishing, and the dated search-index sink.
* ``functions`` – column expressions: cleaning rules by type, log-level
  normalisation, log-line formatting, index names, matching keys.
* ``operators`` – DataFrame-to-DataFrame steps built from those expressions:
  the type-driven cleaner, log filtering and routing, record fingerprints,
  connected components and hierarchy walks.
* ``plans``     – complete batch jobs over named tables.
* ``streaming`` – Structured Streaming jobs for logs and landing files.

Everything is expressed with the DataFrame API so that Catalyst plans it and
the work runs on the executors; Python runs inside tasks only for file I/O.
"""

__version__ = "0.1.0"
