"""Readers and writers for Parquet layers, workbooks, JSON and GeoJSON documents, and tables persisted across runs."""
