"""Structured Streaming versions of the write, alert and statistics operators."""
