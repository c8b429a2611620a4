"""Predefined jobs over the project's tables.

Each job takes a SparkSession and the input directory, and returns a DataFrame. Jobs that write
output also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules define equivalent DuckDB queries, which the tests use as a reference.
"""
