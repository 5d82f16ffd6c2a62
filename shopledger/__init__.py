"""shopledger: retail invoice-line analytics as lazy Spark DataFrame jobs.

The library loads invoice lines (typed Parquet tables, text exports or
uploaded ``.xlsx`` workbooks), cleans them by one of two profiles, and
computes data-quality profiles, revenue KPIs, product and category
rankings, customer value segments, purchase-frequency classes, and sales
by hour, weekday, month and country.  Every analysis is a function from
DataFrame to DataFrame that builds a plan and runs nothing until an action.

Layout:

* ``shopledger.functions`` - column expressions (money, text, calendar, parsing)
* ``shopledger.sources``   - readers, schema conformance, workbooks, storage
* ``shopledger.operators`` - cleaning, profiling and the analyses
* ``shopledger.plans``     - composite runs and ``(spark, data_dir)`` jobs
* ``shopledger.streaming`` - the incremental (Structured Streaming) versions
"""

__version__ = "0.3.0"
