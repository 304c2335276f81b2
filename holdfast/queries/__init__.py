"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains the tables defined in :mod:`holdfast.schemas` as ``NAME.parquet``. A query that
runs a full job writes that job's outputs to a new directory under ``spark.checkpoint.dir``; call the
job in :mod:`holdfast.plans` directly to set the output path.

Each ``*_sql`` module provides DuckDB SQL reference implementations that the tests compare against.
"""
