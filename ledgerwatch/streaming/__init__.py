"""Structured Streaming jobs over postings that arrive continuously, in any order."""
