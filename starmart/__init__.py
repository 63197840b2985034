"""starmart: star-schema ETL, data-quality checks and sales analytics on Spark.

The library reads a retail store's normalized order tables (Parquet, a SQL
dump's text or a JDBC database), reshapes them into one fact table and four
dimensions, validates and publishes them as Parquet, and answers sales
questions with Spark's built-in DataFrame and SQL operators.

Sub-packages:

* ``sources``   -- readers and writers: raw Parquet tables, dump text, JDBC,
  star folders and the catalog.
* ``functions`` -- column expressions shared by every job (cleaning, keys).
* ``operators`` -- DataFrame-to-DataFrame building blocks: the star, the
  analytics, the data-quality checks, approximate summaries.
* ``plans``     -- whole jobs: the ETL, publishing, reprocessing, serving SQL,
  and one ``(spark, root)`` entry point per named query.
* ``streaming`` -- Structured Streaming jobs over the order event feed and
  arriving order lines.
"""

__version__ = "0.1.0"
