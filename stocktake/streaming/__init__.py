"""Tables updated incrementally by Structured Streaming as snapshots arrive."""
