"""End-to-end batch jobs over a folder of tables (``<folder>/<name>.parquet``).

Each job takes ``(spark, folder)`` and returns a DataFrame; nothing is collected.
Result SQL constants beside a job state its result in DuckDB SQL over the same
tables, registered as views under their names, and are used by the tests.
"""
