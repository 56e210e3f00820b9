"""Structured Streaming jobs over a landing folder. Each run processes the newly available files and then stops."""
