"""Distributed DataFrame-to-DataFrame operators."""
