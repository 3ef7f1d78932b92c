"""Structured Streaming jobs: landing, refining, counting, joining, scoring."""
