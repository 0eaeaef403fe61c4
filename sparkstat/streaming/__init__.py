"""Structured Streaming jobs: incremental prediction metrics and keyed upserts of training rows."""
