"""Spark jobs, grouped by subject.

A job is a function that takes a SparkSession and a data directory and returns a DataFrame. Most
accept additional keyword arguments: ``analysis`` to override the default settings, and ``output``
to set the output directory, which defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a matching ``<module>_sql`` with equivalent DuckDB reference queries. The tests
compare job results against those queries.
"""
