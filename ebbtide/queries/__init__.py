"""Analysis queries, each a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a path or URI containing the Parquet tables named in ``ebbtide.sources.tables``.
Queries that write data use a new folder under ``spark.checkpoint.dir`` on each call.

Each constant ending in ``_SQL`` is a DuckDB reference implementation of the query above it, written
for clarity rather than scale. The tests compare each query's result with its reference SQL.
"""
