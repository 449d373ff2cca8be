"""Prepare a text corpus for training: filter, de-duplicate, mix and encode.

``STAGES`` lists (name, function) in order.  Each function takes ``(spark, docs, sf_dir)``
and returns a DataFrame that is written as Parquet and read back as the next stage's
``docs``.  All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deckmart.llm.exact_dedup import drop_copies
from deckmart.llm.jaccard_join import drop_similar
from deckmart.llm.mixing import mix_documents
from deckmart.llm.pieces import N_BEST, encode_documents
from deckmart.llm.staging import staged
from deckmart.llm.toxicity import drop_toxic
from deckmart.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects; ``labels`` of the folder train it."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of equal texts."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    return drop_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every document as often as its source's weight asks for."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in the mix, for each of its best segmentations."""
    return encode_documents(docs, n=N_BEST)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("n-gram Jaccard join", remove_near_copies),
    ("source mixing", mix_sources),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the encoded corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name.split()[0].lower()}")
    return docs
