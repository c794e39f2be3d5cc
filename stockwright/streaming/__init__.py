"""Structured Streaming jobs that incrementally update their results as reports and corrections arrive."""
