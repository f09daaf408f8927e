"""Approximate aggregations using mergeable sketches, for metrics too costly to compute exactly."""
