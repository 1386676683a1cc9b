"""Writers for report output directories, persisted tables and intermediate results."""
