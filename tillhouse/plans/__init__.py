"""Predefined plans that run each job and report against a directory of source tables.

Each plan takes ``(spark, data_dir)`` and returns a DataFrame. Plans that write output use a new
directory under ``spark.checkpoint.dir`` and return the data read back from it. Each module has a
companion ``*_sql`` module that defines the expected results in DuckDB SQL.
"""
