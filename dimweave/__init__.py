"""dimweave: dimensional-model building blocks on Spark DataFrames.

The package turns raw JSON and CSV extracts into checked dimensional models:
staging, cleaning, deduplication, upserts, surrogate keys, dimension
lookups, profiling and data-quality checks, with Parquet, CSV and JDBC
output and both batch and incremental loading.  Three models are built from
those parts: a music play star schema, query-first lookup tables of
listening sessions, and a city model linking crime, rental listings and
weather by date and grid cell.

Subpackages:

* ``functions`` - Column expressions (time parts, unit conversions, integer
  parsing, grid coordinates, hash keys).
* ``operators`` - DataFrame-to-DataFrame operators (first/last per key,
  serial keys, merges, lookups, profiles, checks).
* ``sources`` / ``sinks`` - file, table and JDBC readers and writers.
* ``plans`` - the three models and their end-to-end jobs.
* ``streaming`` - incremental and interval-scoped loads.
* ``queries`` - named queries over a folder of input tables.
"""

__version__ = "0.1.0"
