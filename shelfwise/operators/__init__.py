"""Reusable relational building blocks: the pairing walk, tree scoring, model
checks, scaling, fold assignment, quality reports and experiment statistics."""
