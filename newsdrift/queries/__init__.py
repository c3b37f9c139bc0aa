"""Named queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

A data directory contains the tables in `schemas.TABLES`, each stored as `NAME.parquet` or as a table `NAME`. It is
treated as read-only: a query that runs a job writes to a scratch store and returns the job's output from there.
"""
