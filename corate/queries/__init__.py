"""Predefined queries over a directory containing the tables in ``sources.tables``.

Each takes ``(spark, sf_dir)`` and returns a DataFrame. Queries that write output use a new
directory under ``spark.checkpoint.dir``. Where a result can be expressed in plain SQL, an adjacent
``_SQL`` constant holds a brute-force DuckDB reference query, and the tests compare the two.
"""
