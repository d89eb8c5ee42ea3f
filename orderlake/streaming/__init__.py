"""Structured Streaming jobs that update tables incrementally as files land.

Late data is always accepted, so the jobs use no watermark. Per-order and per-customer state is
therefore never evicted, and is stored in RocksDB to keep it off the executor heap.
"""
