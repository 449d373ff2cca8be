"""Resumable enrichment: durable per-batch progress, publish only when complete.

Commander names of the call log are split into ``batches`` hash buckets.
Each bucket's chosen replies are written as one table of a progress
namespace (a :class:`~deckmart.sinks.table_store.TableStore`), whose commit
record makes the bucket durable all at once.  A restarted job lists the
committed buckets and skips them, so no (commander, method) pair is looked
up again after its reply was recorded.
Tables are published only after the last bucket is done, through the same
atomic switch as :func:`deckmart.plans.loads.load_enriched`, so the result
equals an uninterrupted run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckmart.operators import enrichment as enr
from deckmart.plans.loads import _publish_enrichment, _roots
from deckmart.session import scratch_dir
from deckmart.sinks.table_store import TableStore
from deckmart.sources import tables

BATCH_PREFIX = "replies_batch_"
PLAN_TABLE = "plan"


def _bucket(n: int):
    return F.pmod(F.xxhash64(F.col("card_name")), F.lit(n))


def recorded_batches(spark: SparkSession, progress: str) -> set[int]:
    """Buckets whose replies are committed in the progress namespace at ``progress``."""
    return {int(t[len(BATCH_PREFIX):]) for t in TableStore(spark, progress).list_tables()
            if t.startswith(BATCH_PREFIX)}


def planned_batches(spark: SparkSession, progress: str, batches: int) -> int:
    """The number of buckets of this progress namespace, fixed by its first run."""
    store = TableStore(spark, progress)
    if PLAN_TABLE not in store.list_tables():
        store.replace({PLAN_TABLE: spark.createDataFrame([(batches,)], "batches int")})
    return store.read(PLAN_TABLE).first()["batches"]


def record_batch(spark: SparkSession, calls: DataFrame, progress: str, b: int, n: int) -> None:
    """Look up the replies of bucket ``b`` and commit them as one table.

    A bucket counts as done only once its commit record exists, so a run
    stopped in the middle of writing a bucket redoes that bucket only.
    """
    outcomes = enr.enrich_with_retry(calls.where(_bucket(n) == b))
    TableStore(spark, progress).replace({f"{BATCH_PREFIX}{b:06d}": outcomes})


def recorded_replies(spark: SparkSession, progress: str) -> DataFrame:
    """All committed replies of the progress namespace."""
    store = TableStore(spark, progress)
    parts = [store.read(t) for t in store.list_tables() if t.startswith(BATCH_PREFIX)]
    return reduce(lambda a, c: a.unionByName(c), parts)


def resume_enrichment(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                      roots: dict[str, str] | None = None, batches: int = 4,
                      max_batches: int | None = None) -> DataFrame | None:
    """Run (or continue) the enrichment load from the progress kept in ``state_dir``.

    ``batches`` counts for the first run only; later runs keep its buckets.
    ``max_batches`` bounds the buckets processed by this invocation (a time
    or quota budget); when buckets remain, nothing is published and ``None``
    is returned.  Otherwise returns ``(table_name, rows)`` of the published
    tables, as the enrichment load does.  Running again after completion
    republishes identical content.
    """
    state_dir = state_dir or scratch_dir(spark, "resume")
    progress = f"{state_dir}/replies"
    calls = tables.api_calls(spark, source_dir)
    batches = planned_batches(spark, progress, batches)
    done = recorded_batches(spark, progress)
    todo = [b for b in range(batches) if b not in done]
    for i, b in enumerate(todo):
        if max_batches is not None and i >= max_batches:
            return None
        record_batch(spark, calls, progress, b, batches)
    outcomes = recorded_replies(spark, progress)
    roots = roots or _roots(spark, None, "resume-publish")
    written = _publish_enrichment(spark, source_dir, roots, ["local"], outcomes=outcomes)
    return spark.createDataFrame([(v.table_name, v.rows) for v in written["local"]],
                                 "table_name string, rows bigint")
