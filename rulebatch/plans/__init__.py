"""Resumable pipelines that span multiple jobs or years."""
