"""Structured Streaming jobs over landed files and the bronze record table."""
