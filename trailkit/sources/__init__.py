"""Readers and writers: Parquet tables, CSV, trajectory trees, snapshots, catalog and JDBC tables."""
