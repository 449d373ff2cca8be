"""List-table jobs: section tagging, naming and list-level checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deckmart.operators import catalog as cat_ops
from deckmart.operators import lists as ops
from deckmart.operators import recommendations as recs
from deckmart.sources import tables


def tagged_list_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twelve known sections stacked with a tag and priority each."""
    return ops.tagged_list_rows(tables.list_entries(spark, source_dir))


def normalize_section_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every (field, header) pair with its child table name and tag."""
    return ops.normalize_section_headers(tables.list_entries(spark, source_dir))


def header_name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct headers that would share one child table."""
    return ops.header_name_collisions(tables.list_entries(spark, source_dir))


def list_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the twelve child tables the marts read."""
    return ops.list_row_counts(tables.list_entries(spark, source_dir))


def list_row_id_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """List-entry row ids delivered more than once."""
    return ops.list_row_id_check(tables.list_entries(spark, source_dir))


def preview_child_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first five rows of each known child table."""
    return ops.preview_child_rows(tables.list_entries(spark, source_dir))


def orphan_list_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """List entries whose parent commander row is missing."""
    return ops.orphan_list_rows(tables.list_entries(spark, source_dir),
                                tables.commanders(spark, source_dir))


def commanders_without_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commanders with no rows in the twelve known sections."""
    return recs.commanders_without_lists(tables.commanders(spark, source_dir),
                                         tables.list_entries(spark, source_dir))


def missing_lists_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per commander, the known sections that are empty."""
    return recs.missing_lists_report(tables.commanders(spark, source_dir),
                                     tables.list_entries(spark, source_dir))


def multi_list_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cards in several sections of one commander."""
    return recs.multi_list_cards(tables.commanders(spark, source_dir),
                                 tables.list_entries(spark, source_dir))


def commander_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commander keys stored more than once."""
    return cat_ops.commander_key_check(tables.commanders(spark, source_dir))


def stale_commanders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched commanders no longer in the catalog."""
    return cat_ops.stale_commanders(tables.commanders(spark, source_dir),
                                    cat_ops.catalog_rows(tables.bulk_cards(spark, source_dir)))


def unenriched_commanders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog commanders a new enrichment run would add."""
    return cat_ops.unenriched_commanders(cat_ops.catalog(tables.bulk_cards(spark, source_dir),
                                                         *cat_ops.COMMANDER_COLUMNS),
                                         tables.commanders(spark, source_dir))
