"""Structured Streaming jobs. Each run processes the available data and stops; the next resumes from its checkpoint.

Transactions can arrive months late and must still be counted, so no watermark is used to drop late data.
Long-lived state is persisted in tables, and every sink is idempotent when a micro-batch is replayed.
"""
