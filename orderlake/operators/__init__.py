"""Reusable relational operators: joins, aggregates, ranking, quality checks, mapping."""
