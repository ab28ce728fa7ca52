"""End-to-end jobs over the input tables.

Each job takes ``(spark, data_dir)`` and optional parameters, and returns its result as a DataFrame. Jobs that write
tables take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each module has a
companion ``<module>_sql`` with the DuckDB reference queries that its jobs are tested against.
"""
