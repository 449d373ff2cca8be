"""Questions users ask of the marts: cards for a commander, commanders by colour or type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deckmart.functions import contains_all
from deckmart.operators import catalog as cat_ops
from deckmart.operators import recommendations as recs
from deckmart.sources import tables

NEW_CARD_TAG = "new_card"


def _inputs(spark: SparkSession, source_dir: str):
    # both marts are insensitive to exact catalog repeats (see plans.marts)
    return (tables.commanders(spark, source_dir), tables.list_entries(spark, source_dir),
            cat_ops.catalog_rows(tables.bulk_cards(spark, source_dir)))


def most_listed_commander(commanders: DataFrame, entries: DataFrame) -> Column:
    """The name of the commander with the most list entries, as a scalar subquery.

    Ties go to the smallest name.  The subquery is evaluated once by Spark and
    inlined into the filter that uses it; nothing is collected by the caller.
    """
    counts = (entries.groupBy("_dlt_parent_id").agg(F.count(F.lit(1)).alias("n"))
              .join(commanders.select(F.col("_dlt_id").alias("_dlt_parent_id"), "name"),
                    "_dlt_parent_id")
              .groupBy("name").agg(F.sum("n").alias("n")))
    top = counts.agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("name"))).alias("m"))
    return top.select("m.name").scalar()


def cards_for_commander(spark: SparkSession, source_dir: str,
                        commander_name: str | None = None) -> DataFrame:
    """Card-mart rows of every commander with exactly this name, in mart order.

    Without a name, the commander with the most list entries is used.
    """
    commanders, entries, cat = _inputs(spark, source_dir)
    name = F.lit(commander_name) if commander_name is not None \
        else most_listed_commander(commanders, entries)
    mart = recs.card_recommendations_unordered(commanders, entries, cat,
                                               _ids_named(commanders, name))
    return recs.order_card_recommendations(mart.where(F.col("commander_name") == name))


def _ids_named(commanders: DataFrame, name: Column) -> DataFrame:
    """Keys of the commanders with this exact name (the only keys whose mart rows can match)."""
    return commanders.where(F.col("name") == name).select("oracle_id")


def new_cards_for_commander(spark: SparkSession, source_dir: str,
                            commander_name: str | None = None) -> DataFrame:
    """``cards_for_commander`` rows whose card is in the commander's new-card list.

    Membership comes from the list rows, not from the mart's tag, so a new
    card that won its mart row under another list still counts.
    """
    commanders, entries, cat = _inputs(spark, source_dir)
    name = F.lit(commander_name) if commander_name is not None \
        else most_listed_commander(commanders, entries)
    ids = _ids_named(commanders, name)
    mart = recs.card_recommendations_unordered(commanders, entries, cat, ids) \
        .where(F.col("commander_name") == name)
    chosen = commanders.join(ids.distinct(), "oracle_id", "left_semi")
    new = (recs.commander_card_recs(chosen, entries)
           .where(F.col("recommendation_type") == NEW_CARD_TAG)
           .select(F.col("commander_oracle_id").alias("n_cid"),
                   F.col("card_name").alias("n_card")).distinct())
    cond = (mart["commander_oracle_id"].eqNullSafe(new["n_cid"])
            & mart["card_name"].eqNullSafe(new["n_card"]))
    return recs.order_card_recommendations(mart.join(new, cond, "left_semi"))


def commanders_by_mana_symbol(spark: SparkSession, source_dir: str,
                              symbols: Sequence[str] = ("{G}",)) -> DataFrame:
    """Commander-mart rows whose mana cost holds every given symbol."""
    mart = recs.commander_recommendations_unordered(
        *_inputs(spark, source_dir), group_filter=contains_all("mana_cost", list(symbols)))
    return recs.order_commander_recommendations(mart)


def commanders_by_type(spark: SparkSession, source_dir: str, text: str = "Elf") -> DataFrame:
    """Commander-mart rows whose type line holds ``text`` (case-sensitive)."""
    mart = recs.commander_recommendations_unordered(
        *_inputs(spark, source_dir), group_filter=_type_has(text))
    return recs.order_commander_recommendations(mart)


def _type_has(text: str) -> Column:
    """``type_line`` holds ``text`` exactly (case-sensitive); a null type line never matches."""
    return F.coalesce(F.col("type_line").contains(text), F.lit(False))


def find_commanders(spark: SparkSession, source_dir: str,
                    symbols: Sequence[str] = ("{G}",), text: str = "Creature",
                    k: int = 20) -> DataFrame:
    """The ``k`` most played commanders matching the colours and the type word.

    ``orderBy().limit(k)`` is a distributed top-k (each partition keeps its
    best ``k``); the final numbering runs over those ``k`` rows only.
    """
    mart = recs.commander_recommendations_unordered(
        *_inputs(spark, source_dir),
        group_filter=contains_all("mana_cost", list(symbols)) & _type_has(text))
    order = [F.asc_nulls_last("edhrec_rank"), F.asc("oracle_id"), F.asc("commander_name")]
    picked = mart.orderBy(*order).limit(k)
    return picked.select(F.row_number().over(Window.orderBy(*order)).alias("position"),
                         *mart.columns).orderBy("position")


def color_filtered_card_recs(spark: SparkSession, source_dir: str,
                             symbols: Sequence[str] = ("{W}", "{U}")) -> DataFrame:
    """Card-mart rows of every commander whose mana cost holds all the symbols."""
    commanders, entries, cat = _inputs(spark, source_dir)
    # Every commander row is in the commander mart with its catalog mana cost,
    # so the colour filter reads the staged commanders directly.
    chosen = (recs.stg_commanders(commanders, cat)
              .where(contains_all("mana_cost", list(symbols)))
              .select(F.col("oracle_id").alias("commander_oracle_id")).distinct())
    mart = recs.card_recommendations_unordered(
        commanders, entries, cat, chosen.select(F.col("commander_oracle_id").alias("oracle_id")))
    return recs.order_card_recommendations(mart)
