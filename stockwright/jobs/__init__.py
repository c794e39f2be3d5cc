"""Idempotent batch jobs that publish results or maintain stored tables."""
