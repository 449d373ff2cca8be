"""Catalog jobs: projections, filters and key checks over the bulk card rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deckmart.operators import catalog as ops
from deckmart.session import scratch_dir
from deckmart.sinks.table_store import TableStore
from deckmart.sources import tables


def catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Commander-legal paper catalog built from the landed bulk rows."""
    return ops.catalog(tables.bulk_cards(spark, source_dir))


def project_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every bulk row reduced to the 36 catalog fields (``id`` as ``scryfall_id``)."""
    return ops.project_cards(tables.bulk_cards(spark, source_dir))


def filter_legal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bulk rows legal in Commander."""
    return ops.filter_legal(tables.bulk_cards(spark, source_dir))


def filter_paper(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bulk rows available in paper."""
    return ops.filter_paper(tables.bulk_cards(spark, source_dir))


def filter_commanders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog cards that may lead a deck."""
    return ops.filter_commanders(
        ops.catalog(tables.bulk_cards(spark, source_dir), "oracle_id", "name", "card_details"))


def stg_oracle_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 17-column staging view of the catalog."""
    return ops.stg_oracle_cards(ops.catalog(
        tables.bulk_cards(spark, source_dir),
        *ops.STG_SOURCE_COLUMNS))


QUARANTINE_TABLE = "bulk_cards_quarantine"


def validate_bulk_cards(spark: SparkSession, source_dir: str,
                        quarantine_root: str | None = None) -> DataFrame:
    """Quarantine the bulk rows the loader cannot judge, with the failed checks.

    The rows are written to the ``bulk_cards_quarantine`` table of the
    namespace at ``quarantine_root`` (a fresh folder under the shared
    checkpoint root when not given), replacing its previous content, and the
    written table is returned.  The catalog load itself is unaffected.
    """
    root = quarantine_root or scratch_dir(spark, "quarantine")
    store = TableStore(spark, root)
    store.replace({QUARANTINE_TABLE: ops.validate_bulk_cards(tables.bulk_cards(spark, source_dir))})
    return store.read(QUARANTINE_TABLE)


def repeated_bulk_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bulk rows delivered more than once, with copy counts."""
    return ops.repeated_bulk_rows(tables.bulk_cards(spark, source_dir))


def catalog_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null or repeated catalog keys."""
    return ops.catalog_key_check(ops.catalog(tables.bulk_cards(spark, source_dir), "oracle_id"))


def catalog_name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog names shared by distinct cards."""
    return ops.catalog_name_collisions(
        ops.catalog(tables.bulk_cards(spark, source_dir), "oracle_id", "name"))
