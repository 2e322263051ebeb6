"""The jobs, by subject.

In each package the modules take and return DataFrames, `queries.py` runs them on a folder of
tables, and the `.sql` files state the same results for DuckDB so that tests can compare the two.
"""
