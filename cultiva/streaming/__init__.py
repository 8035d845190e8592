"""Structured Streaming jobs over arriving readings and landed files."""
