"""Bulk-data manifest jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deckmart.sources import manifests as ops
from deckmart.sources import tables


def resolve_bulk_uri(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per manifest fetch, the Oracle Cards URI or ``found = false``."""
    return ops.resolve_bulk_uri(tables.card_manifests(spark, source_dir))


def latest_bulk_uri(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Oracle Cards URI of the latest manifest; fails when it has none."""
    return ops.latest_bulk_uri(tables.card_manifests(spark, source_dir))


def manifest_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per offered bulk file."""
    return ops.manifest_entries(tables.card_manifests(spark, source_dir))
