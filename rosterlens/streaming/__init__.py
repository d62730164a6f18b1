"""Structured Streaming jobs over arriving profile rows and search requests."""
