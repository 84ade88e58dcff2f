"""Relational operators: per-site aggregates, nearest-neighbour labelling, folds and metrics."""
