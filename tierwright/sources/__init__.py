"""Data access and storage: source files, Parquet tables, the catalog and scratch space."""
