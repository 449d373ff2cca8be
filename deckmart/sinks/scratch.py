"""Intermediate results written once below the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deckmart.session import scratch_dir
from deckmart.sinks.table_store import COMPRESSION


def stage_frame(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared checkpoint root and read it back.

    Used where one intermediate feeds several outputs: it is computed once,
    and the lineage of everything downstream starts at the written copy, so a
    lost executor re-reads files instead of recomputing the whole chain.
    """
    path = f"{scratch_dir(spark, purpose)}/data"
    df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
    return spark.read.parquet(path)
