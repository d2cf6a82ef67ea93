"""Retail catalog and sales analytics on Spark.

The package merges raw product feeds into one clean catalog, loads landed
order files into stored order tables with their keys and rules checked, and
builds the denormalized sales fact behind the sales dashboard's reports.

Layout:

* ``sources``   -- readers of the raw inputs and the stored-table folder.
* ``functions`` -- column expressions: text parsing and display formats.
* ``operators`` -- DataFrame -> DataFrame steps (catalog, orders, fact,
  reports, quality audits, approximate aggregates).
* ``plans``     -- multi-step jobs that read and write the store (ingest,
  dashboard, product service).
* ``streaming`` -- Structured Streaming versions of the loaders and reports.
* ``jobs``      -- one function per named query, taking ``(spark, tables_dir)``.
"""

__all__ = ["schemas", "session"]
