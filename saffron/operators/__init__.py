"""Relational building blocks: joins, aggregates, ranking, sampling and metrics."""
