"""Bulk-data manifests: which file holds the Oracle Cards export.

A manifest fetch lists the bulk files on offer as an array of entries.  The
catalog loader downloads the first entry named exactly ``Oracle Cards``; a
manifest without one is an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORACLE_CARDS = "Oracle Cards"


def oracle_entry(data: str = "data", entry_name: str = ORACLE_CARDS) -> Column:
    """The first element of ``data`` whose name equals ``entry_name`` exactly, or null."""
    return F.get(F.filter(F.col(data), lambda e: e["name"] == F.lit(entry_name)), 0)


def resolve_bulk_uri(manifests: DataFrame) -> DataFrame:
    """Per manifest fetch: whether an Oracle Cards entry exists and its URI."""
    return (manifests.select("manifest_id", "fetched_at", oracle_entry().alias("e"))
            .select("manifest_id", "fetched_at", F.col("e").isNotNull().alias("found"),
                    F.col("e.download_uri").alias("download_uri")))


def latest_bulk_uri(manifests: DataFrame) -> DataFrame:
    """The Oracle Cards URI of the most recent fetch; fails when it has none.

    The latest fetch is found with one ``max`` over (fetched_at, manifest_id),
    an aggregate with a map-side step; older manifests are never consulted.
    """
    latest = manifests.agg(F.max(F.struct("fetched_at", "manifest_id", "data")).alias("m"))
    resolved = latest.select(F.col("m.manifest_id").alias("manifest_id"),
                             F.col("m.fetched_at").alias("fetched_at"),
                             oracle_entry("m.data").alias("e"))
    guard = F.when(F.col("e").isNotNull(), F.lit(True)).otherwise(F.raise_error(F.concat(
        F.lit("not found: no 'Oracle Cards' entry in manifest "),
        F.coalesce(F.col("manifest_id").cast("string"), F.lit("<none>")))))
    return resolved.where(guard).select("manifest_id", "fetched_at",
                                        F.col("e.download_uri").alias("download_uri"))


def manifest_entries(manifests: DataFrame) -> DataFrame:
    """One row per offered file, with its 0-based position in the manifest."""
    return (manifests.select("manifest_id", F.posexplode("data").alias("position", "e"))
            .select("manifest_id", F.col("position").cast("int").alias("position"),
                    F.col("e.type").alias("type"), F.col("e.name").alias("name"),
                    F.col("e.download_uri").alias("download_uri"),
                    F.col("e.size").alias("size"), F.col("e.updated_at").alias("updated_at")))
