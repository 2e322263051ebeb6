"""Sketches and samples that approximate aggregations too expensive to compute exactly."""
