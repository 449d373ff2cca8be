"""Recommendation jobs: the intermediate rows and the two marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deckmart.operators import catalog as cat_ops
from deckmart.operators import recommendations as ops
from deckmart.session import published_dir
from deckmart.sinks.table_store import TableStore
from deckmart.sources import tables


def _inputs(spark: SparkSession, source_dir: str):
    return (tables.commanders(spark, source_dir), tables.list_entries(spark, source_dir))


def commander_card_recs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every recommendation row with its commander and inclusion rate."""
    return ops.commander_card_recs(*_inputs(spark, source_dir))


def card_recommendations_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """The card mart as a lazy, ordered DataFrame (nothing written).

    The catalog lookup keeps one row per name by a ``min``, which exact
    repeats cannot change, so it reads the catalog rows without the
    de-duplicating shuffle.
    """
    cat = cat_ops.catalog_rows(tables.bulk_cards(spark, source_dir))
    return ops.card_recommendations(*_inputs(spark, source_dir), cat)


def commander_recommendations_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """The commander mart as a lazy, ordered DataFrame (nothing written).

    Commander groups are distinct rows, so exact catalog repeats cannot
    change them; the catalog rows are read without de-duplication.
    """
    cat = cat_ops.catalog_rows(tables.bulk_cards(spark, source_dir))
    return ops.commander_recommendations(*_inputs(spark, source_dir), cat)


def _publish_mart(spark: SparkSession, name: str, mart: DataFrame, root: str | None,
                  order, cluster_by: list[str]) -> DataFrame:
    """Replace mart ``name`` and return it ordered.

    Each file of the table holds one key range (so per-file min/max
    statistics prune lookups by key); the mart's own order is applied to the
    returned result.
    """
    store = TableStore(spark, root or published_dir(spark, "marts"))
    store.replace({name: mart}, cluster_by={name: cluster_by})
    return order(store.read(name))


def card_recommendations(spark: SparkSession, source_dir: str,
                         root: str | None = None) -> DataFrame:
    """What cards to add to a commander's deck: replace the card mart table, return it ordered.

    The mart is written to the ``card_recommendations`` table of the
    namespace at ``root`` - a fixed folder under the shared checkpoint root
    when not given - replacing its previous content in one switch.
    """
    cat = cat_ops.catalog_rows(tables.bulk_cards(spark, source_dir))
    mart = ops.card_recommendations_unordered(*_inputs(spark, source_dir), cat)
    return _publish_mart(spark, "card_recommendations", mart, root,
                         ops.order_card_recommendations, ["commander_oracle_id", "card_name"])


def commander_recommendations(spark: SparkSession, source_dir: str,
                              root: str | None = None) -> DataFrame:
    """Which commander to build next: replace the commander mart table, return it ordered."""
    cat = cat_ops.catalog_rows(tables.bulk_cards(spark, source_dir))
    mart = ops.commander_recommendations_unordered(*_inputs(spark, source_dir), cat)
    return _publish_mart(spark, "commander_recommendations", mart, root,
                         ops.order_commander_recommendations, ["edhrec_rank", "oracle_id"])


def stg_commanders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commanders with their catalog attributes."""
    cat = cat_ops.catalog(tables.bulk_cards(spark, source_dir), *cat_ops.STG_SOURCE_COLUMNS)
    return ops.stg_commanders(tables.commanders(spark, source_dir), cat)


def card_name_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recommendation rows with catalog text by exact name."""
    cat = cat_ops.catalog(tables.bulk_cards(spark, source_dir), *cat_ops.STG_SOURCE_COLUMNS)
    return ops.card_name_lookup(*_inputs(spark, source_dir), cat)


def rank_cards_by_synergy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows numbered within each (commander, card) by score."""
    return ops.rank_cards_by_synergy(*_inputs(spark, source_dir))


def rate_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose inclusion rate is missing or above one."""
    return ops.rate_anomalies(*_inputs(spark, source_dir))


def approx_recommended_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct recommended cards per commander."""
    return ops.approx_recommended_cards(*_inputs(spark, source_dir))
