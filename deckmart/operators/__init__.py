"""Relational building blocks: catalog, lists, recommendation marts, checks."""
