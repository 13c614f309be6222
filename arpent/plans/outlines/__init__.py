"""Per-geometry operations: measurement, validation, repair and simplification."""
