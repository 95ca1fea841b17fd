"""Relational DataFrame transformations for pages, links, traffic and edits."""
