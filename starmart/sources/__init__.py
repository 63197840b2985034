"""Readers and writers: raw Parquet tables, dump text, JDBC, star folders and the catalog."""
