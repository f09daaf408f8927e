"""Spark ML models of account behaviour: risk, type, volume, activity patterns and outliers."""
