"""Restartable enrichment through a client: replies are recorded while the job runs.

The journal is a Parquet folder with one row per commander that was asked about, below a
fingerprint of the inputs, so that a run on other inputs finds nothing recorded.  An error of
the client does not lose what was answered before: the tasks return it as a row, the rows are
committed, and only then does the job fail.  Commanders are asked about in waves, each committed
before the next begins, which bounds what a lost driver or a killed job has to ask again.

Nothing is published before the last commander is complete.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckmart.operators import client_enrichment as client
from deckmart.sinks.table_store import TableStore

JOURNAL = f"run string, started bigint, scryfall_id string, {client.ANSWERS}"


class EnrichmentStopped(RuntimeError):
    """The client failed; all complete commanders are recorded for the next run."""


def fingerprint(*inputs: DataFrame) -> str:
    """A name for the rows of the given tables, whatever their order and partitioning."""
    parts = []
    for rows in inputs:
        hashes = [F.sum(F.xxhash64(F.lit(seed), *rows.columns).cast("decimal(38,0)")) for seed in (0, 1)]
        parts.append((rows.columns, *rows.agg(F.count("*"), *hashes).first()))
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:32]


class ReplyJournal:
    """What commanders were answered, in all runs on the same inputs."""

    def __init__(self, spark: SparkSession, folder: str, inputs: str):
        self.spark, self.path = spark, f"{folder.rstrip('/')}/{inputs}"
        spark.createDataFrame([], JOURNAL).write.mode("ignore").parquet(self.path)

    def rows(self) -> DataFrame:
        return self.spark.read.schema(JOURNAL).parquet(self.path)

    def complete(self) -> DataFrame:
        """(scryfall_id, answers) of every commander with all its replies, once each."""
        return (self.rows().where("error is null").groupBy("scryfall_id")
                .agg(F.min_by("answers", F.struct("started", "run")).alias("answers")))

    def repeated_calls(self) -> DataFrame:
        """(scryfall_id, method, repeated_calls): tries made after a commander was complete."""
        done = self.rows().where("error is null").groupBy("scryfall_id").agg(
            F.min(F.struct("started", "run")).alias("done"))
        return (self.rows().join(done, "scryfall_id").where(F.struct("started", "run") > F.col("done"))
                .select("scryfall_id", F.explode("answers").alias("a"))
                .groupBy("scryfall_id", "a.method").agg(F.sum("a.tries").alias("repeated_calls")))


def record_replies(commanders: DataFrame, context: DataFrame, client_factory: Callable[[list[dict]], object],
                   journal: ReplyJournal, asking: client.Asking = client.Asking(), waves: int = 4,
                   partitions: int | None = None) -> None:
    """Ask about every commander that the journal lacks, and record the answers.

    Clients are made per name from its ``context`` rows.  Raises :class:`EnrichmentStopped`
    when a client failed; the wave's complete commanders are recorded by then.
    """
    asking = client.Asking(asking.methods, asking.max_attempts, asking.retry_on, asking.sleep, keep_errors=True)
    run, started = uuid.uuid4().hex, F.unix_micros(F.current_timestamp())

    def of_wave(column: str, wave: int):
        return F.pmod(F.xxhash64(column), F.lit(waves)) == wave

    for wave in range(waves):
        todo = commanders.where(of_wave("name", wave)).select("scryfall_id", "name").join(
            journal.complete().select("scryfall_id"), "scryfall_id", "left_anti")
        if todo.isEmpty():
            continue
        asked = client.ask_client_of(todo, context.where(of_wave("card_name", wave)), client_factory,
                                     asking, partitions=partitions)
        (asked.select(F.lit(run).alias("run"), started.alias("started"), "scryfall_id", "answers", "error")
         .write.mode("append").parquet(journal.path))
        failed = journal.rows().where((F.col("run") == run) & F.col("error").isNotNull()).select("error").first()
        if failed:
            raise EnrichmentStopped(failed["error"])


def enrich_with_journal(commanders: DataFrame, context: DataFrame, client_factory: Callable[[list[dict]], object],
                        state_dir: str, root: str, **options) -> ReplyJournal:
    """Run or continue an enrichment; publish ``commanders`` at ``root`` once all are complete.

    ``state_dir`` keeps the journal between runs.  Started again after its end, the job makes no
    call and publishes the same rows.
    """
    spark = commanders.sparkSession
    journal = ReplyJournal(spark, state_dir, fingerprint(commanders, context))
    record_replies(commanders, context, client_factory, journal, **options)
    enriched = commanders.join(journal.complete(), "scryfall_id").select(*commanders.columns, "answers")
    TableStore(spark, root).replace({"commanders": client.reply_columns(enriched)})
    return journal
