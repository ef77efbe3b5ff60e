"""Structured Streaming versions of the incremental jobs over landed records."""
