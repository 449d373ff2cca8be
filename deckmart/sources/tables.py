"""Read the project's Parquet tables from a folder.

Tables are plain Parquet files named ``<table>.parquet`` (or folders of part
files) below one root.  Readers return the lazy scan so that Catalyst can push
filters and projections into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PROJECT_TABLES = ("card_manifests", "bulk_cards", "commanders",
                  "commander_list_entries", "api_calls", "refresh_manifests", "crawl_history")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def bulk_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "bulk_cards")


def commanders(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "commanders")


def list_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "commander_list_entries")


def api_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "api_calls")


def card_manifests(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "card_manifests")


def refresh_manifests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The manifest that each refresh run started from."""
    return read_table(spark, source_dir, "refresh_manifests")
