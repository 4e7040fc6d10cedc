"""Readers and writers for Parquet, CSV, SAS transport files and incrementally updated tables."""
