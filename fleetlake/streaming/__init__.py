"""Structured Streaming jobs that keep the serving tables up to date.

Each module has a ``start_*`` function that takes a topic, its tables and a ``StreamRun``, and a
one-shot variant that replays an archived topic into a temporary warehouse and returns the result.
"""
