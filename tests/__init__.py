"""Tests for the longshot package."""
