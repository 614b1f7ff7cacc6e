"""Ratings, graphs and machine learning models for fixtures and odds."""
