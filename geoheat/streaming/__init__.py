"""Structured Streaming jobs over the trip feed and raw trip files."""
