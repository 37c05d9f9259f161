"""Structured Streaming loads that restart from recorded progress."""
