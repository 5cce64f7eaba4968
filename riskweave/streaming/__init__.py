"""Structured Streaming jobs that incrementally update features, profiles and scores."""
