"""Land cover statistics by cover code and group, and changes over time."""
