"""Job and report entry points. Each takes (spark, data_dir) and returns a DataFrame.

Queries read their input tables from `data_dir`. Those that write use a new warehouse under the cluster's
shared directory, so each call starts from a clean state. `sql/` contains the equivalent DuckDB queries.
"""
