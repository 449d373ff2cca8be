"""Named destinations (``local``, ``cloud``) and writing one result to several.

The result is computed once: it is staged in the first destination and every
further destination copies the staged Parquet files, so a second destination
never re-runs the job that produced them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from deckmart.sinks.table_store import CHILD_PARTITION, COMPRESSION, TableStore, TableVersion, new_version

DESTINATIONS = ("local", "cloud")
CHOICES = {"local": ["local"], "cloud": ["cloud"], "both": ["local", "cloud"]}


def resolve_destinations(destination: str) -> list[str]:
    """``local``, ``cloud`` or ``both`` (local first); anything else is rejected."""
    if destination not in CHOICES:
        raise ValueError(f"unknown destination {destination!r}; "
                         f"expected one of {sorted(CHOICES)}")
    return CHOICES[destination]


def publish_namespace(spark: SparkSession, roots: dict[str, str], order: Sequence[str],
                      tables: dict[str, DataFrame],
                      children: DataFrame | None = None,
                      check_children: Callable[[DataFrame], None] | None = None,
                      ) -> dict[str, list[TableVersion]]:
    """Replace a namespace's tables in each destination, in ``order``.

    ``children`` (optional) holds many child tables in one frame, told apart
    by a ``child_table`` column; it is written once, partitioned by that
    column, and every value becomes its own table.  ``check_children`` runs
    on the staged children of the first destination before anything is
    committed; raising there leaves every destination unchanged.  All tables
    of one destination switch together in one commit (a snapshot of the
    namespace).
    """
    written: dict[str, list[TableVersion]] = {}
    first_paths: dict[str, TableVersion] = {}
    for i, dest in enumerate(order):
        store = TableStore(spark, roots[dest])
        version = new_version()
        staged: list[TableVersion] = []
        for name, df in tables.items():
            src = df if i == 0 else spark.read.parquet(first_paths[name].path)
            path, rows = store.stage(name, src, version)
            staged.append(TableVersion(name, version, path, None, rows))
        if children is not None and (i == 0 or first_paths["_children"].rows > 0):
            path = f"{store.root}/_children/{version}"
            src = children if i == 0 else spark.read.parquet(first_paths["_children"].path)
            seen = Observation(f"children-{version}")
            (src.observe(seen, F.count(F.lit(1)).alias("n"))
             .write.mode("errorifexists").partitionBy(CHILD_PARTITION)
             .parquet(path, compression=COMPRESSION))
            if seen.get.get("n", 0) > 0:
                if i == 0 and check_children is not None:
                    check_children(spark.read.parquet(path))
                counts = (spark.read.parquet(path).groupBy(CHILD_PARTITION).count()
                          .collect())  # one row per child table
                for row in counts:
                    name = row[CHILD_PARTITION]
                    staged.append(TableVersion(name, version, path, name, row["count"]))
            if i == 0:
                first_paths["_children"] = TableVersion("_children", version, path, None,
                                                        int(seen.get.get("n", 0)))
        if i == 0:
            first_paths.update({v.table_name: v for v in staged if v.part_value is None})
        store.commit(staged, snapshot=True)
        written[dest] = staged
    return written
