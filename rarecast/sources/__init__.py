"""Readers and writers: Parquet tables, positional text, LIBSVM, JDBC, extracts."""
