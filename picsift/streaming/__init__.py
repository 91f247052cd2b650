"""Structured Streaming versions of the manifest jobs over a growing download log."""
