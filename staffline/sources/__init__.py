"""Readers and writers: Parquet tables, CSV folders, JDBC tables and the
published-table workspace."""
