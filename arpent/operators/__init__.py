"""Generic DataFrame transformations that work on any layer and take column names as arguments."""
