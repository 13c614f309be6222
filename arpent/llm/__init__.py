"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing and token files.

Operators take DataFrames with the `documents` columns they require. Row-level operators return their input with
result columns added, replacing any of the same name; the others return a separate table.
"""
