"""Sinks: catalog tables, Parquet folders and JDBC databases, with observed row counts."""
