"""Streaming jobs that update tables incrementally as files arrive.

Rows can arrive arbitrarily late, so no watermark could safely evict data from Spark's state store.
State is kept in the tables instead, and each micro-batch reads only the partitions it affects.
Every batch is idempotent, which gives exactly-once semantics across restarts.
"""
