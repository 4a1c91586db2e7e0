"""Structured Streaming jobs that keep reporting tables current as input files land."""
