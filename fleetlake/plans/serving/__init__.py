"""Serving tables: layout, read queries and repair jobs."""
