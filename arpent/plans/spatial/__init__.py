"""Spatial relationships between geometries: overlaps, unions, adjacency and shared borders."""
