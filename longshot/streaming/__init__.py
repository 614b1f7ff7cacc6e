"""Structured Streaming jobs that read files from landing directories.

Late data is always accepted, so there are no watermarks. Every job writes through idempotent
merges, which makes its output independent of arrival order, batch boundaries and restarts.
"""
