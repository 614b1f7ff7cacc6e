"""Staging and fact tables for surprises, fallen giants and favourite wins."""
