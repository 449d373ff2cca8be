"""Enrichment jobs over the API call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deckmart.operators import catalog as cat_ops
from deckmart.operators import client_enrichment as client
from deckmart.operators import enrichment as ops
from deckmart.operators import nested, profiles
from deckmart.session import published_dir
from deckmart.sinks.scratch import stage_frame
from deckmart.sinks.table_store import TableStore
from deckmart.sources import tables


def enrich_with_retry(spark: SparkSession, source_dir: str) -> DataFrame:
    """The reply used per (commander name, method) under the three-attempt rule."""
    return ops.enrich_with_retry(tables.api_calls(spark, source_dir))


def failed_enrichments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commander/method pairs without a usable reply."""
    return ops.failed_enrichments(cat_ops.catalog(tables.bulk_cards(spark, source_dir), *cat_ops.COMMANDER_COLUMNS),
                                  tables.api_calls(spark, source_dir))


def call_log_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-method summary of the call log."""
    return ops.call_log_report(tables.api_calls(spark, source_dir))


def enrich_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog commanders with their 13 replies; fails if any reply is missing."""
    return ops.enrich_rows(cat_ops.catalog(tables.bulk_cards(spark, source_dir), *cat_ops.COMMANDER_COLUMNS),
                           tables.api_calls(spark, source_dir))


def unnest_children(spark: SparkSession, source_dir: str) -> DataFrame:
    """List replies as child rows, one per element of each section."""
    return ops.unnest_children(ops.enrich_with_retry(tables.api_calls(spark, source_dir)))


def stable_row_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key-derived ids of root (commander) and child (list element) rows."""
    calls = tables.api_calls(spark, source_dir)
    outcomes = ops.enrich_with_retry(calls)
    roots = ops.enrich_rows(cat_ops.catalog(tables.bulk_cards(spark, source_dir), *cat_ops.COMMANDER_COLUMNS), calls,
                            outcomes)
    return ops.stable_row_ids(roots, ops.unnest_children(outcomes))


def flatten_commander_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leaves of the free-form commander JSON."""
    return nested.flatten_commander_data(tables.commanders(spark, source_dir))


def infer_commander_data_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paths and JSON types seen in the free-form commander JSON."""
    return nested.infer_commander_data_schema(tables.commanders(spark, source_dir))


def load_commander_profiles(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Replace the table of typed commander profiles, and that of the replies that are no JSON object.

    ``commander_profiles`` has a row for every commander row; ``unreadable_replies`` keeps the
    text of those that could not be read.  Every reply is parsed once.
    """
    parsed = stage_frame(spark, profiles.commander_profiles(tables.commanders(spark, source_dir)), "parsed-replies")
    store = TableStore(spark, root or published_dir(spark, "profiles"))
    store.replace({
        "commander_profiles": parsed.drop("commander_data"),
        "unreadable_replies": parsed.where("not readable and commander_data is not null").select(
            "oracle_id", "name", "_dlt_id", "commander_data")})
    return store.read("commander_profiles")


#: How replayed calls are asked: as live ones, but without waiting between tries.
REPLAY = client.Asking(sleep=lambda seconds: None)


def full_commanders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalog's commanders with all their card fields."""
    return cat_ops.catalog(tables.bulk_cards(spark, source_dir).where(cat_ops.is_commander()))


def replayable_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a replaying client needs of the call log."""
    return tables.api_calls(spark, source_dir).select(
        "card_name", "method", "attempt", "http_status", "requested_at", "call_id", "body")


def enrich_with_client(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commanders with all card fields, 13 replies and the calls made, by replaying the call log.

    The logged attempts take the place of the API: every call, retry and failure happens as it
    did then, without asking the API again.  The calls are made once and their result is
    written; readers of the returned rows make none.
    """
    asked = client.enrich_with_client_of(full_commanders(spark, source_dir), replayable_calls(spark, source_dir),
                                         client.ReplayedCalls, REPLAY)
    return stage_frame(spark, asked, "client-enrichment")
