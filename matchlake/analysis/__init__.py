"""Analytical queries over the fact tables for analysts, coaches and scouts."""
