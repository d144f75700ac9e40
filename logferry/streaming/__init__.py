"""Structured Streaming versions of the jobs and monitors."""
