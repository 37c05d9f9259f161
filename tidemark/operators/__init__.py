"""Reusable DataFrame operators: keyed merges, reshapes, quality checks and joins."""
