"""retailstar: a retail sales warehouse on Apache Spark.

The package loads product and customer files into dimensions, derives the
store and supplier dimensions, enriches a transaction feed (batch or
streaming) into a denormalised sales fact, and answers warehouse reports
over that star schema. Every step is a DataFrame transformation that Spark
plans, partitions and shuffles; nothing collects table data to the driver.

Layout:

* ``functions``  - column expressions (price and date parsing, calendar parts,
  rounding) built from Spark built-ins.
* ``sources``    - readers and writers: raw tables, feed text, CSV, JDBC, sinks.
* ``operators``  - DataFrame-to-DataFrame building blocks: keyed loads,
  dimension derivation, enrichment, joins, pair counting, aggregations.
* ``plans``      - the warehouse jobs and reports composed from operators.
* ``streaming``  - Structured Streaming versions of the load jobs.
"""

__version__ = "0.1.0"
