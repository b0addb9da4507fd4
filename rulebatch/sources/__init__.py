"""Readers for the raw extracts and storage for result tables."""
