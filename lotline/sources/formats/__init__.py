"""Format-specific functions that split a file into independent chunks and decode each chunk."""
