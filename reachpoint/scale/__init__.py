"""Utilities for bounding per-task work and tolerating executor loss."""
