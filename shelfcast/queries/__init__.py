"""Predefined queries over a directory of input datasets.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Each ``<topic>_sql``
module reimplements the queries of ``<topic>`` in plain DuckDB SQL; the tests compare the results.
"""
