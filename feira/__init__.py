"""feira: order, sales, review and delivery analytics for marketplace exports on Spark.

The library is a set of plain DataFrame -> DataFrame and Column -> Column
functions.  Raw marketplace tables go in, cleaned staging tables, calendar
and state dimensions, sales facts, gap-filled weekly and monthly rollups,
satisfaction and delivery reports, data-quality checks and profiles come out.
Everything is expressed with built-in Spark operators so that Catalyst and
adaptive query execution plan the work.

Subpackages:

* ``sources``   -- declared schemas, table readers, CSV loading, table sinks
* ``functions`` -- Column expressions (calendar rules, labels, exact rounding)
* ``operators`` -- reusable DataFrame operators (dedupe, gap fill, rollups,
  windows, medians, checks, profiles)
* ``plans``     -- the end-to-end datasets built from those operators
* ``streaming`` -- Structured Streaming and incremental versions of the jobs
* ``jobs``      -- batch entry points taking ``(spark, source_dir)``
"""

__version__ = "0.1.0"
