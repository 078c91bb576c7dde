"""Jobs: each reads a folder of raw Parquet tables and runs one operator chain.

Every job takes ``(spark, data_dir)`` and returns a lazy DataFrame (jobs
that publish tables write them first and return what they stored).  Where a
job's result can be stated in plain SQL, the module keeps that statement as
a top-level ``*_SQL`` constant for DuckDB over the same tables; the test
suite compares the two.
"""
