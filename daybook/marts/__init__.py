"""Warehouse marts: the daily account fact table, dimensions, the wide table and rollups."""
