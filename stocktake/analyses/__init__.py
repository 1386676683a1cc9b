"""Storage analyses built from the shared operators."""
