"""Tests for linkloom."""
