"""cubestat: OLAP cubes, data-quality checks, sampling, statistics, text features
and model pipelines as DataFrame-in, DataFrame-out Spark jobs.

Subpackages:

* ``sources``   – reading raw inputs (CSV, LIBSVM, Parquet tables) and writing
  tables, versioned snapshots and incremental loads.
* ``functions`` – Column-level helpers: date parsing and formatting, keyed
  uniform numbers, string and number splitting, chi-square p-values.
* ``operators`` – table operators: cubes and pivots, relational operators and
  keyed updates, integrity checks, sampling, statistics, features, models.
* ``plans``     – end-to-end jobs over named tables, each a function of
  ``(spark, folder)`` returning a DataFrame.
* ``streaming`` – Structured Streaming jobs.
"""

__version__ = "0.1.0"
