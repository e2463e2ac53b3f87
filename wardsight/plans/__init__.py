"""Named queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job use a fresh working
directory and return the job's output, so they never touch a production location. Where a query can be expressed in
plain SQL, it is followed by a ``*_SQL`` constant in DuckDB's dialect, and the tests compare the two results.
"""
