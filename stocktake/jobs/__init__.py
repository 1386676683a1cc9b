"""Batch jobs that write run folders or maintain stored tables. All are safe to rerun."""
