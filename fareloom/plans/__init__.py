"""Named end-to-end queries, each a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables defined in ``fareloom.sources.inputs``. Queries that persist
tables write them to a new directory under ``spark.checkpoint.dir`` and return the data read back.
Each module has a companion ``<module>_sql`` with equivalent DuckDB queries used by the tests.
"""
