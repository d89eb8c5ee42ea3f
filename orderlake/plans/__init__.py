"""Batch jobs that write tables: the full refresh of the lake, and incremental maintenance."""
