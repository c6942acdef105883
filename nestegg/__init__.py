"""Spark jobs for change data capture (CDC), savings data marts and monitoring."""
