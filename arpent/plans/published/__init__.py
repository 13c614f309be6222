"""Read published GeoJSON commune maps back into tables."""
