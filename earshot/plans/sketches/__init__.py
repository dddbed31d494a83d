"""Approximate aggregations using mergeable sketches, for metrics that are expensive to compute exactly."""
