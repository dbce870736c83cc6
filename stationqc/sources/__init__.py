"""Readers and writers: logger files, station CSV files, Parquet tables and shared scratch space."""
