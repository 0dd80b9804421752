"""Structured Streaming jobs: the batch operators applied to arriving rows."""
