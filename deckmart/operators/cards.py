"""Questions about single cards: which are worth owning, which are misspelt, which are missing.

All of them start from the rows of the card mart, in which a card counts once per commander.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from deckmart.operators.catalog import is_commander_legal, is_paper
from deckmart.operators.recommendations import best_row_per_card, commander_card_recs_ranked, score_key


def card_usage(commanders: DataFrame, entries: DataFrame) -> DataFrame:
    """How many commanders and decks use each card, and which commander it suits best.

    The best commander gives the card its highest score, nulls last; ties go to the lowest id.
    """
    mart = best_row_per_card(commander_card_recs_ranked(commanders, entries)).where("card_name is not null")
    best = F.min(F.struct(*score_key(), F.col("commander_oracle_id").isNull().alias("k_no_id"),
                          "commander_oracle_id", "commander_name", "synergy_score")).alias("best")
    return (mart.groupBy("card_name")
            .agg(F.count("*").alias("commanders"), F.sum("num_decks").alias("decks"), best)
            .select("card_name", "commanders", "decks",
                    F.col("best.commander_oracle_id").alias("best_commander_oracle_id"),
                    F.col("best.commander_name").alias("best_commander_name"),
                    F.col("best.synergy_score").alias("best_synergy_score")))


def plain_name(name: str) -> str:
    """A card name without accents, case and surplus white space; other letters stay as they are."""
    bare = (c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
    return " ".join("".join(bare).lower().split())


@F.pandas_udf(StringType())
def plain_names(names: pd.Series) -> pd.Series:
    """Arrow-batched ``plain_name``; the names must not be null."""
    return names.map(plain_name)


def resolve_unknown_cards(commanders: DataFrame, entries: DataFrame, bulk: DataFrame) -> DataFrame:
    """Recommended cards without catalog text, each with the reason and the cards it may stand for.

    ``spelling``: catalog cards have the same plain name; ``excluded``: only cards that the
    catalog leaves out have it; ``unknown``: no card has it.  Only distinct names are normalised.
    """
    used = (commander_card_recs_ranked(commanders, entries).where("card_name is not null")
            .groupBy("card_name").agg(F.count_distinct("commander_oracle_id").alias("commanders"))
            .withColumn("plain", plain_names("card_name")))
    known = (bulk.where("name is not null").groupBy("name")
             .agg(F.max(is_commander_legal() & is_paper()).alias("in_catalog"))
             .withColumn("plain", plain_names("name")).groupBy("plain")
             .agg(F.array_sort(F.collect_list(F.when(F.col("in_catalog"), F.col("name")))).alias("names")))
    names = F.coalesce("names", F.array().cast("array<string>"))
    reason = (F.when(F.size(names) > 0, "spelling").when(F.col("names").isNotNull(), "excluded")
              .otherwise("unknown"))
    return (used.join(known, "plain", "left").where(~F.array_contains(names, F.col("card_name")))
            .select("card_name", reason.alias("reason"), names.alias("catalog_names"), "commanders"))


def suggest_unlisted_cards(similar: DataFrame, sets: DataFrame, commanders: DataFrame,
                           catalog_cards: DataFrame) -> DataFrame:
    """Cards that similar commanders play and a commander's own lists lack, within its colours.

    ``similar`` holds each commander's most similar others, ``sets`` the distinct cards of every
    commander, and ``catalog_cards`` the bulk rows of the catalog, with their colour identity.
    A card fits if one of its catalog rows has no colour that the commander lacks.
    """
    colours = F.array_compact("color_identity")
    coloured = catalog_cards.where("color_identity is not null")
    allowed = coloured.groupBy(F.col("oracle_id").alias("commander_oracle_id")).agg(
        F.flatten(F.collect_set(colours)).alias("allowed"))
    identities = coloured.groupBy(F.col("name").alias("card_name")).agg(
        F.collect_set(F.array_sort(F.array_distinct(colours))).alias("identities"))
    own = sets.unionByName(commanders.select(F.col("oracle_id").alias("commander_oracle_id"),
                                             F.col("name").alias("card_name")))
    theirs = sets.withColumnRenamed("commander_oracle_id", "similar_oracle_id").join(identities, "card_name")
    # colours are compared before any candidate is moved: each set is read once per similar commander
    return (similar.join(allowed, "commander_oracle_id").join(theirs, "similar_oracle_id")
            .where(F.exists("identities", lambda one: F.size(F.array_except(one, "allowed")) == 0))
            .groupBy("commander_oracle_id", "card_name")
            .agg(F.count("*").alias("supporters"), F.sum("similarity").alias("score"))
            .join(own, ["commander_oracle_id", "card_name"], "left_anti")
            .select("commander_oracle_id", "card_name", "supporters", "score"))
