"""Whole jobs and one ``(spark, root)`` entry point per named query."""
