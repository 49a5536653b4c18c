"""Relational building blocks: request filtering, identity linking, skew-safe joins, numbering,
graph components and ranking."""
