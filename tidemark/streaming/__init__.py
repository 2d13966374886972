"""Structured Streaming forms of the upsert and of the change-feed views."""
