"""Structured Streaming versions of the parse job and the reports."""
