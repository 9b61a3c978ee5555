"""Warehouse relations defined as pure DataFrame transformations."""
