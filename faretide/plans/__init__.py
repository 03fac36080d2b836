"""Predefined queries over a data directory containing one `<table>.parquet` per table.

Every query takes `(spark, data_dir)` and returns a DataFrame. Queries that run a full job write
its outputs to scratch space and never modify the data directory; to keep the outputs, call the job
in `faretide.jobs` or `faretide.streaming` with your own paths.

Each module has a matching `_sql` module that defines the expected results in DuckDB SQL for the
tests to compare against.
"""
