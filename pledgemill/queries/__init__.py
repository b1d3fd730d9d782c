"""Predefined queries over a folder of Parquet tables.

Each query takes `(spark, sf_dir)` and returns a DataFrame. Each query module has a matching
`*_sql` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
