"""Layer ingestion: profiling raw data, storing valid rows, and merging later corrections."""
