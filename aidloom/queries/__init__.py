"""Predefined queries that run each job on a directory of Parquet input tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that publish or export data write
it under the session's shared checkpoint directory and return the data read back from there. The ``*_sql`` modules
compute the same results in DuckDB SQL, as an independent reference for the tests.
"""
