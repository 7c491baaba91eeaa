"""Structured Streaming jobs that update tables incrementally as files arrive.

Late rows must never be dropped, and duplicates must be detected however late they arrive. No watermark could therefore
evict anything from Spark's state store, so these jobs keep their state in the tables they write. Each micro-batch merge
is idempotent and independent of batch boundaries and row order.
"""
