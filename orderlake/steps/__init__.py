"""Intermediate steps of the refresh, exposed as tables for tracing how a value was derived."""
