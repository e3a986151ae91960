"""orderlens: retail-order cleaning and reporting on Spark.

The library turns raw customer and order extracts (and CSV files landed over
time) into typed, cleaned tables, joins them with the product catalogue, and
produces the monthly, top-customer, category and regional reports that a
dashboard reads, together with data-quality audits.

Every operator is a lazy ``DataFrame -> DataFrame`` transformation built from
``pyspark.sql.functions``; jobs in :mod:`orderlens.plans` and
:mod:`orderlens.streaming` read, transform and publish whole tables.
"""

__version__ = "0.1.0"
