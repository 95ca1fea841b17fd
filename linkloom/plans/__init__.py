"""End-to-end pipelines from tables or raw dumps to final outputs, each with one entry point."""
