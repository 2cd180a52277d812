"""Predefined queries over a directory of competition tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new
directory under ``spark.checkpoint.dir``; to choose the output path, use the jobs in
``stepledger.plans`` and ``stepledger.streaming``.

The ``*_SQL`` constant next to a query is its simple, unoptimised reference implementation in
DuckDB SQL. The tests compare the two results.
"""
