"""Structured Streaming jobs over landing folders of arrival files."""
