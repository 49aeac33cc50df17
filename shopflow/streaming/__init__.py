"""Structured Streaming jobs: sources, exact event-time windows, resumable state."""
