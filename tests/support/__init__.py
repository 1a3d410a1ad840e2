"""Test data builders and simple, unoptimized reference models for verifying results."""
