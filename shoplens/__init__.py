"""shoplens: product analytics for a shopping app, as Spark DataFrame jobs.

Every operator is a function from DataFrames to a lazy DataFrame built from
built-in Spark expressions, so Catalyst can prune columns, push filters into
the Parquet scan and plan partial aggregation before each shuffle.

Subpackages:

* ``functions``  – shared column expressions (rates, flags, money, seconds).
* ``sources``    – table schemas, readers, typing of raw text, Parquet sinks.
* ``operators``  – metrics, sessions, retention, funnels, checks, profiles.
* ``plans``      – named jobs over a folder of tables, loads and refreshes.
* ``streaming``  – Structured Streaming versions of the live metrics.
"""

__version__ = "0.1.0"
