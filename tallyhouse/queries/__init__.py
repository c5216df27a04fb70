"""Predefined queries over a directory that contains each input table as ``<table>.parquet``.

Every query is a function of ``(spark, data_dir)``. Queries that write output also accept a
``warehouse``, which defaults to a new directory under the session's shared directory.

Constants ending in ``_SQL`` define a query's expected result in DuckDB SQL, over views named after
the input tables. The tests compare each query against its reference SQL.
"""
