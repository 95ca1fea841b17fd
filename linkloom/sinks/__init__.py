"""Sinks for output folders, search bulk files and tables that support upserts."""
