"""Readers for the raw inputs: JSON trees, CSV folders, Parquet and JDBC."""
