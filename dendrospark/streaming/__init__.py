"""Structured Streaming versions of the distance-folder and request jobs."""
