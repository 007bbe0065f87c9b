"""Structured Streaming jobs over a landing folder of loan or card files."""
