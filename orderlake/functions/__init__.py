"""Shared column expressions, built from native Spark functions without Python UDFs."""
