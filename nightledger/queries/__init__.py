"""Predefined jobs and reports over a folder of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that persist data write to
``output`` or a scratch folder, never to ``data_dir``. Most modules have a ``_sql`` counterpart with
equivalent DuckDB SQL, and the tests compare the results of the two.
"""
