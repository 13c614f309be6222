"""Commune-level reports: profiles, map locations and file names."""
