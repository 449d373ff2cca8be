"""The reply per (commander, method), kept current while the call log streams in.

The call log is read as a file stream.  Each (name, method) group keeps, in
the streaming aggregation's state, the earliest successful attempt within the
retry budget and the set of (attempt, time, call id, status) tuples seen.
Sets and minimums are insensitive to order and repetition, so late rows are
simply merged and a re-delivered ``call_id`` changes nothing; no watermark
discards late rows.  Progress and state live in the checkpoint folder, so a
restarted query neither loses nor repeats rows.  Every micro-batch records
the updated groups (see :mod:`deckmart.streaming.upsert`), at a cost that
grows with the batch's updates rather than with the whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deckmart.operators.enrichment import MAX_ATTEMPTS, OK_STATUS, finish_outcomes
from deckmart.sinks.table_store import TableStore
from deckmart.streaming.upsert import compact, upsert

API_CALL_SCHEMA = ("call_id bigint, card_name string, method string, attempt int, "
                   "requested_at timestamp, logged_at timestamp, http_status int, "
                   "error string, body string, elapsed_ms int")
RESULT_TABLE = "call_outcomes"
KEYS = ["card_name", "method"]


def outcome_state(calls: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Streaming aggregation of call rows into per-group outcome state."""
    ok = (F.col("http_status") == OK_STATUS) & (F.col("attempt") <= max_attempts)
    tried = F.struct(F.col("attempt"), F.col("requested_at"), F.col("call_id"),
                     F.col("http_status"))
    return calls.groupBy(*KEYS).agg(
        F.min(F.when(ok, F.struct(F.col("attempt"), F.col("requested_at"), F.col("call_id"),
                                  F.col("body")))).alias("win"),
        F.collect_set(tried).alias("tries"),
        F.max("attempt").alias("max_attempt"))


def start_call_outcomes(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                        result_root: str, files_per_trigger: int = 1,
                        max_attempts: int = MAX_ATTEMPTS) -> StreamingQuery:
    """Start the stream over the Parquet files landing in ``landing_dir``."""
    calls = (spark.readStream.schema(API_CALL_SCHEMA)
             .option("maxFilesPerTrigger", files_per_trigger)
             .parquet(landing_dir))
    store = TableStore(spark, result_root)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        upsert(store, RESULT_TABLE, finish_outcomes(batch, max_attempts), KEYS, epoch_id)

    return (outcome_state(calls, max_attempts).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(merge).start())


def run_call_outcomes(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                      result_root: str, files_per_trigger: int = 1) -> DataFrame:
    """Consume everything that has landed, stop, and return the result table."""
    q = start_call_outcomes(spark, landing_dir, checkpoint_dir, result_root, files_per_trigger)
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    store = TableStore(spark, result_root)
    compact(store, RESULT_TABLE, KEYS)
    return store.read(RESULT_TABLE)
