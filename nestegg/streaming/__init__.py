"""Streaming jobs that keep warehouse tables up to date.

Changes may arrive duplicated, out of order or days late, and none may be lost, so no stream uses a
watermark. Deduplication uses Spark's RocksDB state store. All other state is held in bucketed warehouse
tables, which each micro-batch looks up by key and commits together with its batch ID.
"""
