"""Structured Streaming jobs over arrival files as they land in a folder."""
