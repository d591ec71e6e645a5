"""Structured Streaming jobs over arriving trip and weather files."""
