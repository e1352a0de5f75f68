"""Structured Streaming loads of landed replies."""
