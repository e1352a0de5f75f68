"""Analytical marts, serving queries, quality checks and load jobs."""
