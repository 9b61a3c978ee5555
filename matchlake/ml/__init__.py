"""Ratings and machine learning models."""
