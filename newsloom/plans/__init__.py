"""Predefined queries over a directory of input tables.

Every public function in this package takes ``(spark, data_dir)`` and returns
a DataFrame. Queries that write output use a new directory under
``spark.checkpoint.dir``. Each module has a companion ``*_sql`` module with the
equivalent DuckDB SQL, and the tests compare their results.
"""
