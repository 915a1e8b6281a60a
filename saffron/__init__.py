"""saffron: batch analytics on raw text tables with PySpark.

The library turns raw line tables (play logs, artist names, aliases, forest
cover measurements, recipe JSON, mail folders, notes files) into clean tables,
counts, features, models and evaluation reports.  Every step is a DataFrame
transformation or a ``pyspark.ml`` estimator, so the work is partitioned and
shuffled by Spark and grows with the cluster.

Layout:

- ``saffron.sources``   readers and strict or lenient parsers of raw lines, writers
- ``saffron.functions`` column expressions (JVM tokenisation, string hashing,
  seeded uniform draws)
- ``saffron.operators`` relational building blocks (joins, aggregates, ranking,
  sampling, metrics)
- ``saffron.models``    model fitting and scoring on top of ``pyspark.ml``
- ``saffron.plans``     whole jobs: one function per report, taking
  ``(spark, root)`` where ``root`` is the folder holding the input tables
- ``saffron.streaming`` Structured Streaming ingest and search of recipe lines
"""

__version__ = "0.1.0"
