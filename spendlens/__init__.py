"""spendlens: ad-spend and billing analytics on Apache Spark.

Sub-packages:

* ``sources`` – declared schemas, table catalog, CSV / Parquet writers;
* ``functions`` – column expressions (dates, buckets, JSON fields, URLs, money);
* ``operators`` – reusable DataFrame operators (keep-first, top-n, measures);
* ``plans`` – the reports and jobs, each a lazy DataFrame plan;
* ``streaming`` – continuously maintained spend and status state.
"""

__version__ = "0.1.0"
