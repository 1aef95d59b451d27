"""Reusable DataFrame transformations for retention campaigns."""
