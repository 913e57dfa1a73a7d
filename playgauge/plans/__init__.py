"""Batch queries over the review tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that also write
output take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each ``*_sql`` module holds the DuckDB reference queries that the corresponding module is tested against.
"""
