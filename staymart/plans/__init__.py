"""Warehouse build stages: extract, dimensions, fact, validation and publishing."""
