"""Spark MLlib models trained on the snapshot history."""
