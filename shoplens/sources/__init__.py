"""Readers and writers: Parquet tables, CSV, JSON records, JDBC, message streams, warehouse."""
