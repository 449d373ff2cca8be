"""Readers for the project's tables, landed JSON files and bulk-data manifests."""
