"""Structured Streaming jobs: landing message topics, de-duplication and live keyed state."""
