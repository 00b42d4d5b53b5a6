"""Structured Streaming jobs that keep the star schema and its metrics up to date."""
