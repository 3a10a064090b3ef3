"""sparkmart: warehouse builds and data-quality checks as Spark DataFrame jobs.

The package cleans raw landing extracts, builds a customer dimension and an
incrementally loaded transaction fact, keeps type-2 customer history, runs row
tests and metric checks, ingests build and scan result artifacts, and turns all
of it into audit tables, summaries and pass/fail verdicts.

Layout:

- ``functions``: pure ``Column`` builders (cleaning rules, artifact field rules).
- ``operators``: ``DataFrame -> DataFrame`` building blocks (dedupe, tests,
  checks, incremental upserts, history, artifact flattening, reports).
- ``sources``: reading and writing tables (Parquet, CSV, JDBC, audit appends).
- ``plans``: the named jobs, each ``(spark, root) -> DataFrame`` over a folder
  of landing tables.
- ``streaming``: Structured Streaming versions of the landing jobs.
"""

__version__ = "0.1.0"
