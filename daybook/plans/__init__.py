"""Warehouse model definitions, publishing locations and build orchestration."""
