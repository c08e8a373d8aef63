"""orderly: a Spark-native sales data refinery.

Raw ("bronze") copies of an operational sales database are cleaned,
validated, versioned and joined into "silver" tables, then aggregated into
"gold" KPI tables, using only Spark's DataFrame, SQL and Structured
Streaming APIs.

Layout:

* ``functions``  -- row-level building blocks (cleaning, keys, expectations)
* ``operators``  -- reusable relational operators (latest-by-key, type-2
  history, hierarchy walks, connected components, distributed ranking,
  sketches)
* ``sources``    -- bronze readers, JDBC and file ingest, table storage
* ``plans``      -- the silver and gold table definitions as DataFrame plans
* ``streaming``  -- restartable Structured Streaming versions of the jobs
* ``jobs``       -- runnable jobs that read a bronze folder, write the named
  datasets and return the result
"""

__version__ = "0.1.0"
