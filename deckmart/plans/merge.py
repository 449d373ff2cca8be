"""Merge crawls into the loaded commanders and both marts without rebuilding them.

Every merge adds a layer: the crawl's commanders with their list entries, and the mart rows and
counts worked out for these commanders alone.  A commander belongs to the newest layer that
holds its ``oracle_id``; readers leave its rows in older layers out.  So a merge costs what the
crawl costs, whatever is loaded already.  All tables of a layer become visible in one commit; a
failed merge changes nothing.  After several merges, the visible rows are written as one layer.

Card text in the card mart is that of the catalog given at the merge; after a catalog load, the
marts are rebuilt.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckmart.operators import catalog as cat_ops
from deckmart.operators import recommendations as recs
from deckmart.plans.loads import crawl_tables
from deckmart.session import scratch_dir
from deckmart.sinks.table_store import TableStore, TableVersion, new_version
from deckmart.sources import tables

#: The tables of a layer, with the column that says whose rows they are.
OWNER = {"commanders": "oracle_id", "list_entries": "commander_oracle_id",
         "card_recommendations": "commander_oracle_id", "commander_stats": "oracle_id"}
MAX_LAYERS = 8


class LayeredLoads:
    """Loaded commanders, their lists and marts below ``root``, kept current by merges."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.store = spark, TableStore(spark, root)

    def _layers(self) -> list[dict[str, TableVersion]]:
        """The tables of every layer, newest first."""
        layers: dict[str, dict[str, TableVersion]] = {}
        for name, version in self.store.current().items():
            table, layer = name.split("@")
            layers.setdefault(layer, {})[table] = version
        return [layers[k] for k in sorted(layers, reverse=True)]

    def read(self, name: str) -> DataFrame:
        """The visible rows of a table: every commander's from its newest layer."""
        owner, parts, newer = F.col(OWNER[name]), [], None
        for layer in self._layers():
            rows = self.spark.read.parquet(layer[name].path)
            if newer is not None:
                rows = rows.join(newer, owner.eqNullSafe(F.col("_newer")), "left_anti")
            parts.append(rows)
            held = self.spark.read.parquet(layer["commanders"].path).select(F.col("oracle_id").alias("_newer"))
            newer = held.distinct() if newer is None else newer.unionByName(held).distinct()
        return reduce(DataFrame.unionByName, parts)

    def merge(self, commanders: DataFrame, entries: DataFrame, cat: DataFrame) -> None:
        """Replace the given commanders with all their rows, add new ones and keep all others."""
        if len(self._layers()) >= MAX_LAYERS:
            self.compact()
        version, staged = new_version(), []

        def write(name: str, rows: DataFrame) -> DataFrame:
            path, count = self.store.stage(f"{name}@{version}", rows, version)
            staged.append(TableVersion(f"{name}@{version}", version, path, None, count))
            return self.spark.read.parquet(path)

        owners = commanders.select(F.col("_dlt_id").alias("_dlt_parent_id"),
                                   F.col("oracle_id").alias("commander_oracle_id"))
        commanders = write("commanders", commanders)
        entries = write("list_entries", entries.join(owners, "_dlt_parent_id"))
        write("card_recommendations", recs.card_recommendations_unordered(commanders, entries, cat))
        write("commander_stats", recs.commander_stats(recs.commander_card_recs(commanders, entries)))
        self.store.commit(staged)

    def compact(self) -> None:
        """Write the visible rows as the only layer."""
        version = new_version()
        self.store.replace({f"{name}@{version}": self.read(name) for name in OWNER}, snapshot=True)

    def commander_recommendations(self, cat: DataFrame) -> DataFrame:
        """The commander mart, from the kept counts; no list row is read."""
        groups = recs.commander_groups(self.read("commanders"), cat)
        return recs.with_commander_stats(groups, self.read("commander_stats"))


def merge_new_crawl(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Merge the logged crawl into the loaded tables and return the commander mart.

    ``refreshed`` tells which commanders the crawl covered.
    """
    loads = LayeredLoads(spark, root or scratch_dir(spark, "merged-loads"))
    columns = ["_dlt_id", "oracle_id", "name", "scryfall_id"]
    cat, commanders, entries = crawl_tables(spark, source_dir, scratch_dir(spark, "crawl"))
    loads.merge(tables.commanders(spark, source_dir).select(*columns), tables.list_entries(spark, source_dir),
                cat_ops.catalog_rows(tables.bulk_cards(spark, source_dir)))
    loads.merge(commanders.select(*columns), entries, cat)
    covered = commanders.select(F.col("oracle_id").alias("_covered")).distinct().withColumn("refreshed", F.lit(True))
    mart = loads.commander_recommendations(cat)
    return mart.join(covered, F.col("oracle_id").eqNullSafe(F.col("_covered")), "left").select(
        *mart.columns, F.coalesce("refreshed", F.lit(False)).alias("refreshed"))
