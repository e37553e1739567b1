"""Structured Streaming jobs over review landings."""
