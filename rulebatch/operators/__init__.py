"""Skew-tolerant DataFrame operators shared across jobs."""
