"""Reusable DataFrame transforms: picking rows per key, merges, history, ranking, audits."""
