"""Structured Streaming jobs for incoming addresses, edits and files."""
