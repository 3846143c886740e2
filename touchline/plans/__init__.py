"""End-to-end jobs. Each public job takes ``(spark, data_dir)`` and returns a DataFrame.

Modules also hold reference SQL (DuckDB dialect, tables registered under their names)
for the jobs whose result SQL can state; tests compare the two.
"""
