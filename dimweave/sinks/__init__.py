"""Writers: Parquet datasets, quoted CSV, catalog tables and JDBC."""
