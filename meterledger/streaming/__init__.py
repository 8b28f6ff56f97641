"""Structured Streaming jobs over the utility's landed report files."""
