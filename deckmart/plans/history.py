"""A history of commanders' card data across loads, which each replace the loaded tables.

Open versions are one table, replaced by every load.  The versions that a load closes are a
table of their own and never written again, so a load costs what the commanders cost, however
long the history is.  Both become visible in one commit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckmart.operators import catalog as cat_ops
from deckmart.session import scratch_dir
from deckmart.sinks.scratch import stage_frame
from deckmart.sinks.table_store import TableStore
from deckmart.sources import tables

#: The card values whose changes make a new version.
VALUES = ("name", "mana_cost", "cmc", "type_line", "oracle_text", "power", "toughness", "rarity", "set",
          "set_name", "released_at", "edhrec_rank")
OPEN, CLOSED = "open_versions", "closed_at_load_"


def one_row_per_commander(rows: DataFrame) -> DataFrame:
    """``(oracle_id, now)``: each commander's values from its row with the lowest print and row id."""
    row_id = F.col("_dlt_id") if "_dlt_id" in rows.columns else F.lit(None).cast("string")
    key = (F.col("scryfall_id").isNull().alias("k_null"), F.col("scryfall_id"), row_id.alias("k_row"))
    return (rows.where("oracle_id is not null").groupBy("oracle_id")
            .agg(F.min(F.struct(*key, F.struct(*VALUES).alias("now"))).alias("best"))
            .select("oracle_id", F.col("best.now").alias("now")))


def record_load(store: TableStore, rows: DataFrame, load: int) -> None:
    """Add load number ``load`` to the history; loads are recorded in ascending order.

    Commanders whose values are as before keep their version, so recording the same load once
    more changes nothing.  Versions that a load closed are never replaced.
    """
    now = one_row_per_commander(rows)
    if OPEN in store.current():
        before = store.read(OPEN).select("oracle_id", F.struct(*VALUES).alias("was"), "valid_from")
    else:
        before = now.select("oracle_id", F.col("now").alias("was"), F.lit(load).cast("long").alias("valid_from")).limit(0)
    both = stage_frame(store.spark, before.join(now, "oracle_id", "full_outer"), "compared-versions")
    same = F.col("was").eqNullSafe(F.col("now"))
    since = F.when(same, F.col("valid_from")).otherwise(F.lit(load).cast("long"))
    changed = {OPEN: both.where("now is not null").select("oracle_id", "now.*", since.alias("valid_from"))}
    closed = both.where(F.col("was").isNotNull() & ~same).select(
        "oracle_id", "was.*", "valid_from", F.lit(load).cast("long").alias("valid_to"))
    if not closed.isEmpty():
        if f"{CLOSED}{load}" in store.current():
            raise ValueError(f"load {load} is already recorded, with other rows")
        changed[f"{CLOSED}{load}"] = closed
    store.replace(changed)


def read_history(store: TableStore) -> DataFrame:
    """All versions of all commanders; ``valid_to`` is null for those that are still valid."""
    closed = [store.read(name) for name in store.list_tables() if name.startswith(CLOSED)]
    still_valid = store.read(OPEN).withColumn("valid_to", F.lit(None).cast("long"))
    return reduce(DataFrame.unionByName, closed, still_valid)


def snapshot_commanders(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Record the loaded commanders, then those of the current catalog, and return the history."""
    store = TableStore(spark, root or scratch_dir(spark, "commander-history"))
    record_load(store, tables.commanders(spark, source_dir), 1)
    record_load(store, cat_ops.catalog(tables.bulk_cards(spark, source_dir).where(cat_ops.is_commander())), 2)
    return read_history(store)
