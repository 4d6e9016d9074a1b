"""Named queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

The data directory contains the input tables as ``<table>.parquet``. Queries that run a job give it a new
scratch location. Each module has a matching ``<module>_sql`` with a simple DuckDB SQL reference
implementation intended for small data; the tests compare the results of the two.
"""
