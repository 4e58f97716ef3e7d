"""Structured Streaming jobs that keep statistics and rankings current as files land."""
