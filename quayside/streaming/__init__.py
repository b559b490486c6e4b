"""Structured Streaming variants of the landing and reconciliation jobs."""
