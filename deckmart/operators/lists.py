"""Recommendation-list rows: section tagging and list-level checks.

List entries arrive as one long table, one row per element of one section of
one commander's reply.  The twelve sections the marts read are recognised by
(payload field, normalised header) through a literal nested map, which keeps
the lookup inside the scan's code-generated stage: no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckmart.functions import child_table_name, normalize_header
from deckmart.schemas import SECTIONS


def section_lookup(list_field: Column | str = "list_field",
                   header: Column | str = "section_header") -> Column:
    """``struct(tag, priority)`` of a known section, or null for any other section."""
    by_field: dict[str, list] = {}
    for s in SECTIONS:
        by_field.setdefault(s.list_field, []).append(s)
    outer = []
    for field, sections in by_field.items():
        inner = []
        for s in sections:
            inner += [F.lit(s.header),
                      F.struct(F.lit(s.tag).alias("tag"), F.lit(s.priority).alias("priority"))]
        outer += [F.lit(field), F.create_map(*inner)]
    f = F.col(list_field) if isinstance(list_field, str) else list_field
    return F.element_at(F.element_at(F.create_map(*outer), f), normalize_header(header))


def tagged_list_rows(entries: DataFrame) -> DataFrame:
    """The twelve sections stacked with uniform names and a constant tag each.

    Other sections are dropped; repeated rows are kept; values are unchanged.
    ``list_priority`` (1-12, stacking order) and ``list_idx`` are carried for
    the tie-break of the card mart.
    """
    tagged = entries.withColumn("_section", section_lookup())
    return (tagged.where(F.col("_section").isNotNull())
            .select(F.col("_dlt_parent_id").alias("parent_id"),
                    F.col("name").alias("card_name"),
                    F.col("sanitized").alias("card_slug"),
                    "num_decks", "potential_decks",
                    F.col("synergy").alias("synergy_score"),
                    "cmc", "type_line",
                    F.col("_section.tag").alias("recommendation_type"),
                    F.col("_section.priority").alias("list_priority"),
                    F.col("_dlt_list_idx").alias("list_idx")))


def normalize_section_headers(entries: DataFrame) -> DataFrame:
    """Every (field, header) pair with its child table name, tag and entry count."""
    return (entries.groupBy("list_field", "section_header")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("list_field", "section_header",
                    child_table_name("list_field", "section_header").alias("child_table"),
                    section_lookup().getField("tag").alias("recommendation_type"),
                    "rows"))


def header_name_collisions(entries: DataFrame) -> DataFrame:
    """Child table names reached from two or more distinct headers."""
    return (entries.select("list_field", "section_header").distinct()
            .groupBy(child_table_name("list_field", "section_header").alias("child_table"))
            .agg(F.array_sort(F.collect_set("section_header")).alias("headers"))
            .where(F.size("headers") >= 2))


def _sections_frame(entries: DataFrame) -> DataFrame:
    """The twelve sections as rows, built from literals (twelve rows, no scan)."""
    spark = entries.sparkSession
    return spark.createDataFrame(
        [(s.priority, s.tag, s.child_table) for s in SECTIONS],
        "list_priority int, recommendation_type string, child_table string")


def list_row_counts(entries: DataFrame) -> DataFrame:
    """Rows per known child table, zero for a section that has none."""
    counts = (tagged_list_rows(entries).groupBy("list_priority")
              .agg(F.count(F.lit(1)).alias("n")))
    return (_sections_frame(entries).join(counts, "list_priority", "left")
            .select("child_table", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def preview_child_rows(entries: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of each known child table by (parent, position, row id).

    ``row_number`` filtered to ``<= n`` is planned with a partial group limit
    before the shuffle, so each input partition sends at most ``n`` rows per
    section whatever the section's size.
    """
    tagged = entries.withColumn("_section", section_lookup()).where(
        F.col("_section").isNotNull())
    w = Window.partitionBy("_prio").orderBy("_dlt_parent_id", "_dlt_list_idx", "_dlt_id")
    return (tagged.select(F.col("_section.priority").alias("_prio"),
                          child_table_name("list_field", "section_header").alias("child_table"),
                          "_dlt_id", "_dlt_parent_id", "_dlt_list_idx", "name",
                          "num_decks", "synergy")
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= n)
            .select("child_table", "_dlt_id", "_dlt_parent_id", "_dlt_list_idx", "name",
                    "num_decks", "synergy"))


def list_row_id_check(entries: DataFrame) -> DataFrame:
    """List-entry row ids that occur more than once."""
    return (entries.groupBy("_dlt_id").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def orphan_list_rows(entries: DataFrame, commanders: DataFrame) -> DataFrame:
    """List entries (any section) whose parent commander row does not exist."""
    parents = commanders.select(F.col("_dlt_id").alias("_dlt_parent_id")).distinct()
    return (entries.select("_dlt_id", "_dlt_parent_id", "list_field", "section_header", "name")
            .join(parents, "_dlt_parent_id", "left_anti")
            .select("_dlt_id", "_dlt_parent_id", "list_field", "section_header", "name"))
