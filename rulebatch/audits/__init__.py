"""Data quality checks across all extracts, to run before relying on job results."""
