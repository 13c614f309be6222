"""The crop code dictionary: spreadsheet ingestion, merging of editions and coverage checks."""
