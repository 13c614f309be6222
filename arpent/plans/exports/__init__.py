"""Exports for the map site: full layers, per-commune files, tiles and the complete site."""
