"""Structured Streaming jobs over application and head-count change feeds."""
