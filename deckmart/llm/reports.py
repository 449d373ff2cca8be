"""The operators applied to a folder of tables: ``(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deckmart.llm import (decontamination, exact_dedup, item_search, jaccard_join, licenses, mixing,
                          personal_data, pieces, ranked_search, secrets, sharding, toxicity,
                          vector_clusters)
from deckmart.sources.tables import read_table


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "documents")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mix_report(documents(spark, source_dir))


def license_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licenses named or quoted in each document."""
    return licenses.scan_licenses(documents(spark, source_dir))


def piece_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of the best segmentations of each document."""
    return pieces.encode_documents(documents(spark, source_dir))


def similar_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-duplicate documents that each document belongs to."""
    return jaccard_join.similar_documents(documents(spark, source_dir))


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.copies_report(documents(spark, source_dir))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in each document, as character spans."""
    return personal_data.personal_data_report(documents(spark, source_dir))


def nearest_by_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best BM25 matches among all documents for every twentieth one."""
    docs = documents(spark, source_dir)
    return ranked_search.search(docs, ranked_search.twentieth_queries(docs))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score and decision for each document."""
    return toxicity.toxicity_report(documents(spark, source_dir), read_table(spark, source_dir, "labels"))


def leaked_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secret candidates in all documents, with the forest's verdict."""
    return secrets.secrets_report(documents(spark, source_dir))


def balanced_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight shards of equal bytes, similar metadata together."""
    return sharding.shard_report(documents(spark, source_dir))


def vector_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of every embedding vector, with its distance to the centre."""
    return vector_clusters.cluster_report(read_table(spark, source_dir, "embeddings"))


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that belong to passages of benchmark items."""
    return decontamination.contamination_report(documents(spark, source_dir),
                                                read_table(spark, source_dir, "benchmark"))


def documents_for_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return item_search.rank_documents(documents(spark, source_dir),
                                      read_table(spark, source_dir, "benchmark"))
