"""Structured Streaming jobs over folders of event files."""
