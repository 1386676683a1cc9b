"""Readers for CSV snapshots, manually maintained lookup files and typed tables."""
