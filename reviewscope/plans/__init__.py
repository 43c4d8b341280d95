"""Named queries: each takes ``(spark, data_dir)`` and runs over the Parquet tables in that directory.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL queries for the tests.
"""
