"""Readers and writers: Parquet tables, folders, archives, CSV, JDBC and published outputs."""
