"""Metrics for the volume and engagement dashboard. Soft-deleted transactions are excluded."""
