"""Batch jobs and reports, grouped by subject area.

Each report is a DataFrame transformation, paired with a ``(spark, location)`` entry point that
runs it on a ``Dataset``.
"""
