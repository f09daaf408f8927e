"""Staging layer: standardize raw column names and types, and deduplicate accounts."""
