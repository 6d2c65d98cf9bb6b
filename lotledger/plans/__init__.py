"""Batch jobs.

Each module defines jobs over DataFrames and tables, followed by entry points of the form
``job(spark, data_dir)`` that run them on a directory of Parquet tables. The ``*_sql`` modules
provide reference implementations in DuckDB SQL, which the tests compare the jobs against.
"""
