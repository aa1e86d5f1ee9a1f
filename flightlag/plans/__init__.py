"""Named queries: functions taking (spark, data_dir) that apply the operators to a directory of flight tables.

Queries expressible in SQL have a DuckDB reference query, ``<NAME>_SQL``, in the same module. It reads views
named after the tables and is written independently of the Spark code. The tests compare the two results.
"""
