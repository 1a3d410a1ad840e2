"""Models that predict values missing from the source data."""
