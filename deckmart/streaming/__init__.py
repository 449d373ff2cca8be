"""Structured Streaming variants of the call-log and card-mart jobs."""
