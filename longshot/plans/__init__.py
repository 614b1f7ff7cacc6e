"""Idempotent batch jobs that read, transform and write data."""
