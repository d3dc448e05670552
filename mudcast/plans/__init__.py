"""Batch jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Jobs that persist tables write to ``out_dir``, defaulting to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules hold the equivalent DuckDB reference queries used by the tests.
"""
