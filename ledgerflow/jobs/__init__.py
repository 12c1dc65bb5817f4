"""Jobs of one argument pair ``(spark, tables_dir)`` over the named Parquet tables in a folder.

Each job returns a lazy DataFrame. Where a job's result can be stated in SQL,
the SQL sits beside it as a constant (``*_SQL``), written for DuckDB over the
same tables registered as views under their names; tests compare the two.
"""
