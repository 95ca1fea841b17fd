"""End-to-end tests for the built-in queries on complete wiki datasets."""
