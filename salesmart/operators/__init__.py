"""Relational building blocks: survivor selection, ranking, bounded broadcasts."""
