"""Named queries over a folder of input tables.

Each public function takes ``(spark, tables_dir)``, reads the Parquet input
tables it needs from ``tables_dir`` (``play_log.parquet``,
``song_files.parquet``, ...) and returns a DataFrame.  Where a query's result
can be stated in plain SQL, the SQL sits beside it as a module constant; the
tests run it on DuckDB over the same tables and compare.
"""
