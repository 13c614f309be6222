"""Test helpers: small table builders, row comparisons and brute-force reference geometry."""
