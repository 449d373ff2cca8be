"""Intermediate tables in the shared working folder, and shared column helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from deckmart.session import scratch_dir

#: White space of the corpus rules: space, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\x0c\r"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage with files that every executor can reach, so lost executors
    cost a reread and not a recomputation of the whole text scan.
    """
    path = f"{scratch_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(text: Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(text, F.lit(""))
