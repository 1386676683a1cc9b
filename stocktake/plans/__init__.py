"""Report specifications, validated before any data is read."""
