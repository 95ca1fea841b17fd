"""Readers and parsers for input files, intermediate formats and stored wiki tables."""
