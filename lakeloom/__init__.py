"""lakeloom: composable PySpark DataFrame and Structured Streaming operators.

The library turns raw files, database tables and API responses into cleaned,
quality-gated tables and analyses them: relational queries and bulk table
changes, equity returns and volatility, retail metrics and RFM segmentation,
descriptive statistics and regression, country-indicator panels, regex search
over text and host telemetry.

Layout:

* ``functions``  Column expressions (text, numbers, dates, JSON, arrays).
* ``operators``  Generic DataFrame -> DataFrame operators (relational,
  ranking, statistics, table changes, quality rules).
* ``sources``    Readers and writers (files, catalog tables, JDBC, HTTP).
* ``plans``      Domain logic composed from the operators.
* ``streaming``  Structured Streaming versions of the feeds.
* ``jobs``       Runnable queries: each takes ``(spark, tables_dir)`` and
  returns a DataFrame over the Parquet tables found in ``tables_dir``.
"""

__version__ = "0.1.0"
