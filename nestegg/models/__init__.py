"""Staging, mart and monitoring models, with incremental loads and repairs for the materialized ones."""
