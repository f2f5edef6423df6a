"""Structured Streaming versions of the rating jobs and the change-feed aggregation."""
