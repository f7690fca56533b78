"""Structured Streaming jobs over order lines and order headers arriving as files."""
