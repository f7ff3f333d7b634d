"""Batch jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write output also take an ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

A ``.sql`` file next to a job contains the equivalent DuckDB query. The tests compare the two results.
"""
