"""A namespace of Parquet tables replaced by writing a new version, then switching.

Plain Parquet has no atomic overwrite: an overwrite deletes the old files
first, so a failed job leaves readers an empty or partial table.  A store
writes every new table version into its own folder and only then appends one
commit record that names the versions; readers resolve a table through the
newest commit.  The append is a single small file written by one Spark job
commit, so readers switch from the complete old versions to the complete new
ones in one step, and several tables (a root table and its children, or both
marts) switch together.  Older versions stay on disk for readers that already
resolved them.

Layout below the namespace root::

    <table>/<version>/part-*.parquet     table data, one folder per version
    _commits/part-*.parquet              commit records (version, table, path, ...)

On engines with a transactional table format the same guarantee comes from its
own atomic replace; this store needs nothing beyond Parquet files.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Partition column of a dataset that holds several child tables.
CHILD_PARTITION = "child_table"

#: Row ids are hex digests, which take half the space with an entropy coder.
COMPRESSION = "zstd"

COMMIT_SCHEMA = ("version string, table_name string, path string, part_value string, "
                 "rows bigint, snapshot boolean, committed_at timestamp")


@dataclass(frozen=True)
class TableVersion:
    table_name: str
    version: str
    path: str
    part_value: str | None
    rows: int


def new_version() -> str:
    """A version id that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """One namespace of versioned tables below ``root`` (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- writing -----------------------------------------------------------

    def stage(self, name: str, df: DataFrame, version: str,
              cluster_by: list[str] | None = None) -> tuple[str, int]:
        """Write ``df`` as a new, not yet visible version of table ``name``.

        With ``cluster_by``, every file holds one range of these columns.
        Returns the folder and the number of rows written, counted by an
        observation during the write (no second pass over the data).
        """
        path = f"{self.root}/{name}/{version}"
        seen = Observation(f"rows-{name}-{version}")
        if cluster_by:
            df = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
        df.observe(seen, F.count(F.lit(1)).alias("n")).write.mode("errorifexists") \
            .parquet(path, compression=COMPRESSION)
        return path, int(seen.get.get("n", 0))

    def commit(self, versions: list[TableVersion], snapshot: bool = False) -> None:
        """Make the staged versions visible in one step.

        With ``snapshot=True`` the commit lists the whole namespace: tables
        not named in it are no longer listed.
        """
        rows = [(v.version, v.table_name, v.path, v.part_value, int(v.rows), snapshot, None)
                for v in versions]
        (self.spark.createDataFrame(rows, COMMIT_SCHEMA)
         .withColumn("committed_at", F.current_timestamp())
         .coalesce(1).write.mode("append").parquet(f"{self.root}/_commits"))

    def replace(self, tables: dict[str, DataFrame], snapshot: bool = False,
                cluster_by: dict[str, list[str]] | None = None) -> list[TableVersion]:
        """Write new versions of the given tables, then switch to all of them at once."""
        version = new_version()
        staged = []
        for name, df in tables.items():
            path, rows = self.stage(name, df, version, (cluster_by or {}).get(name))
            staged.append(TableVersion(name, version, path, None, rows))
        self.commit(staged, snapshot=snapshot)
        return staged

    # -- reading -----------------------------------------------------------

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/_commits")
        except Exception as exc:  # no commit yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def current(self) -> dict[str, TableVersion]:
        """The visible version of every table of the namespace.

        Visible are the tables committed at or after the newest snapshot
        commit, each at its newest commit.  The log is resolved by Spark (a
        scalar subquery for the snapshot, one aggregate per table), so the
        driver receives one row per visible table however long the log grows.
        """
        log = self._log()
        if log is None:
            return {}
        start = log.where(F.col("snapshot")).agg(F.max("version")).scalar()
        newest = (log.where(F.col("version") >= F.coalesce(start, F.lit("")))
                  .groupBy("table_name")
                  .agg(F.max(F.struct("version", "path", "part_value", "rows")).alias("c"))
                  .collect())  # one row per visible table
        return {r.table_name: TableVersion(r.table_name, r.c.version, r.c.path,
                                           r.c.part_value, r.c.rows) for r in newest}

    def list_tables(self) -> list[str]:
        """Table names in code-point order (views are not tables and never listed)."""
        return sorted(self.current())

    def read(self, name: str) -> DataFrame:
        """The current content of table ``name``."""
        v = self.current().get(name)
        if v is None:
            raise KeyError(f"table not found: {name}")
        df = self.spark.read.parquet(v.path)
        if v.part_value is not None:
            df = df.where(F.col(CHILD_PARTITION) == v.part_value).drop(CHILD_PARTITION)
        return df

    def read_parts(self, schema: str) -> DataFrame:
        """The rows of all current child tables in one frame; empty when there are none."""
        parts = [v for v in self.current().values() if v.part_value is not None]
        if not parts:
            return self.spark.createDataFrame([], schema)
        named = F.col(CHILD_PARTITION).isin([v.part_value for v in parts])
        return self.spark.read.schema(f"{schema}, {CHILD_PARTITION} string").parquet(
            *sorted({v.path for v in parts})).where(named).drop(CHILD_PARTITION)

    def table_rows(self) -> DataFrame:
        """``(table_name, rows)`` of every visible table."""
        rows = [(v.table_name, v.rows) for v in self.current().values()]
        return self.spark.createDataFrame(rows, "table_name string, rows bigint")
