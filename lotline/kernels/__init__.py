"""Small helpers that run inside tasks, on one row or one Arrow batch at a time."""
