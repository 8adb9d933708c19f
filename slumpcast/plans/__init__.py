"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a new
directory under ``spark.checkpoint.dir``; call the underlying job to choose the output path.

Unless documented otherwise, queries count duplicate rows, match ids exactly, and drop plays
that have no valid date in their game id or have a null in a grouping column.

Each module has a companion ``<module>_sql.py`` with equivalent DuckDB SQL. The library never
runs that SQL; the tests use it as a reference implementation.
"""
