"""Structured Streaming jobs over re-extracted task versions."""
