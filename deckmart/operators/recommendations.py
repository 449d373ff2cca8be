"""Recommendation rows and the two marts.

* ``commander_card_recs``  - every tagged list row joined to its commander,
  with the inclusion rate.
* ``card_recommendations`` - "what cards should I add to this deck?": the
  best row per (commander, card) with the catalog's text.
* ``commander_recommendations`` - "which commander should I build next?":
  one summary row per commander, by popularity.

Plan notes.  The best row per (commander, card) is chosen with a ``min`` over
a struct whose leading fields are the ranking key, so no group is sorted or
held whole.  The card mart deals its rows by card name, which spreads a hot
commander and is the order that the catalog join needs too.  The catalog
is reduced to one row per name *before* it is joined, so long rules text never
travels through the ranking shuffle and the join cannot fan out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckmart.functions import round_half_away
from deckmart.operators.catalog import stg_oracle_cards
from deckmart.operators.lists import tagged_list_rows
from deckmart.schemas import CARD_RECOMMENDATIONS, COMMANDER_GROUP, SECTION_TAGS
from deckmart.sinks.scratch import stage_frame

RECS_COLUMNS = ["commander_oracle_id", "commander_name", "card_name", "card_slug",
                "num_decks", "potential_decks", "inclusion_rate", "synergy_score", "cmc",
                "type_line", "recommendation_type"]


def inclusion_rate(num: str = "num_decks", den: str = "potential_decks") -> Column:
    """``num / den`` to 4 places when ``den > 0`` and ``num`` is set, else null; not clamped."""
    n, d = F.col(num), F.col(den)
    return F.when((d > 0) & n.isNotNull(),
                  round_half_away(n.cast("double") / d.cast("double"), 4))


def commander_keys(commanders: DataFrame) -> DataFrame:
    """Commander id, name and row id, the side of the parent/child join.

    ``commander_print`` only breaks ties between rows of one commander id.  It is null where
    all of them have the same print, so that list rows need not carry it.
    """
    alike, own = Window.partitionBy("oracle_id"), F.col("scryfall_id")
    one_print = (F.count(own).over(alike) == F.count("*").over(alike)) & (
        F.min(own).over(alike) == F.max(own).over(alike))
    return commanders.select(F.col("_dlt_id").alias("parent_id"),
                             F.col("oracle_id").alias("commander_oracle_id"),
                             F.col("name").alias("commander_name"),
                             F.when(~one_print, own).alias("commander_print"))


def commander_card_recs_ranked(commanders: DataFrame, entries: DataFrame) -> DataFrame:
    """``commander_card_recs`` plus ``list_priority`` and ``list_idx`` for tie-breaks.

    An inner equi-join on the parent row id drops orphans and commanders
    without lists.  The commander side is small; adaptive execution
    broadcasts it when its measured size is under the threshold and otherwise
    sort-merge joins, splitting the hot commander's partition (skew join).
    """
    rows = tagged_list_rows(entries)
    return (rows.join(commander_keys(commanders), "parent_id", "inner")
            .select("commander_oracle_id", "commander_name", "card_name", "card_slug",
                    "num_decks", "potential_decks", inclusion_rate().alias("inclusion_rate"),
                    "synergy_score", "cmc", "type_line", "recommendation_type",
                    "list_priority", "list_idx", "commander_print"))


def commander_card_recs(commanders: DataFrame, entries: DataFrame) -> DataFrame:
    """All recommendation rows with commander and inclusion rate, repeats kept."""
    return commander_card_recs_ranked(commanders, entries).select(*RECS_COLUMNS)


def score_key(score: str = "synergy_score") -> list[Column]:
    """Ascending sort fields equivalent to ``score DESC NULLS LAST`` (NaN highest)."""
    s = F.col(score)
    return [s.isNull().alias("k_null"),
            F.when(F.isnan(s), F.lit(float("-inf"))).otherwise(-s).alias("k_neg")]


def rank_cards_by_synergy(commanders: DataFrame, entries: DataFrame) -> DataFrame:
    """Position of each row within its (commander, card) by score, priority, position."""
    rows = commander_card_recs_ranked(commanders, entries).select(
        "commander_oracle_id", "card_name", "recommendation_type", "synergy_score", "list_idx",
        "list_priority")
    order = [F.desc_nulls_last("synergy_score"), F.asc("list_priority"), F.asc("list_idx")]
    return numbered(rows, ["commander_oracle_id", "card_name"], order, "rn").drop("list_priority")


def numbered(rows: DataFrame, group: list[str], order: list[Column], name: str) -> DataFrame:
    """Add ``row_number`` within ``group`` by ``order``; no task holds a whole group.

    Rows are dealt to ranges of (group, order) and written.  Each range numbers its own part of
    a group, and adds how many rows of the group lie in the ranges before it.
    """
    ranged = stage_frame(rows.sparkSession, rows.repartitionByRange(*group, *order).withColumn(
        "_range", F.spark_partition_id()), "ranked-rows")
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(*group, "_range").count().select(
        *[F.col(c).alias(f"_{c}") for c in group], F.col("_range").alias("_of"),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    own = ranged.withColumn("_place", F.row_number().over(Window.partitionBy(*group, "_range").orderBy(*order)))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group]
    return own.join(offsets.where("_offset > 0"), [F.col("_range") == F.col("_of"), *same], "left").select(
        *rows.columns, (F.col("_place") + F.coalesce("_offset", F.lit(0))).cast("int").alias(name))


def catalog_by_name(cat: DataFrame) -> DataFrame:
    """One catalog row per name: the lowest ``oracle_id`` (nulls last).

    Remaining ties (prints sharing a key) are broken on the carried columns,
    so the choice is deterministic.
    """
    stg = stg_oracle_cards(cat).where(F.col("name").isNotNull())
    best = F.min(F.struct(F.col("oracle_id").isNull().alias("k_null"),
                          F.col("oracle_id"), F.col("mana_cost"), F.col("oracle_text"),
                          F.col("rarity"))).alias("k")
    return (stg.groupBy("name").agg(best)
            .select(F.col("name").alias("card_name"),
                    F.col("k.oracle_id").alias("catalog_oracle_id"),
                    F.col("k.mana_cost").alias("mana_cost"),
                    F.col("k.oracle_text").alias("oracle_text"),
                    F.col("k.rarity").alias("rarity")))


def best_row_per_card(recs_ranked: DataFrame) -> DataFrame:
    """The winning list row of every (commander, card); null names form one group.

    Winner: highest score (nulls last), then lowest list priority, then
    lowest list position; remaining ties go to the commander row with the lowest
    print id and the smallest carried values, so the result never depends on
    partitioning.
    """
    payload = ["commander_name", "card_slug", "cmc", "type_line", "inclusion_rate",
               "synergy_score", "recommendation_type", "num_decks", "potential_decks"]
    key = score_key() + [F.col("list_priority"), F.col("list_idx"), F.col("commander_print")]
    best = F.min(F.struct(*key, *[F.col(c) for c in payload])).alias("b")
    return (recs_ranked.groupBy("commander_oracle_id", "card_name").agg(best)
            .select("commander_oracle_id", "card_name", *[F.col(f"b.{c}").alias(c)
                                                            for c in payload]))


def card_order() -> list[Column]:
    """The sort columns of the card mart."""
    return [F.asc("commander_oracle_id"), F.desc_nulls_last("synergy_score"), F.asc("card_name")]


def order_card_recommendations(df: DataFrame) -> DataFrame:
    """Commander ascending, then score descending with nulls last; equal scores by card name."""
    return df.orderBy(*card_order())


def card_recommendations_unordered(commanders: DataFrame, entries: DataFrame,
                                   cat: DataFrame,
                                   commander_ids: DataFrame | None = None) -> DataFrame:
    """The card mart without its final sort (for writers and further filters).

    ``commander_ids`` (a frame with ``oracle_id``) limits the mart to those
    commanders before any list row is joined; a mart row belongs to exactly
    one commander key, so the kept rows are the same as filtering the full
    mart.
    """
    if commander_ids is not None:
        commanders = commanders.join(commander_ids.select("oracle_id").distinct(),
                                     "oracle_id", "left_semi")
    # dealt by card once, rows serve both the choice per commander and card and the catalog join
    # values that follow from others are added after the move
    tags = F.array(*[F.lit(t) for t in SECTION_TAGS])
    rows = (commander_card_recs_ranked(commanders, entries).drop("inclusion_rate", "recommendation_type")
            .repartition("card_name").withColumn("inclusion_rate", inclusion_rate())
            .withColumn("recommendation_type", F.element_at(tags, F.col("list_priority"))))
    best = best_row_per_card(rows)
    return (best.join(catalog_by_name(cat), "card_name", "left")
            .select(*CARD_RECOMMENDATIONS))


def card_recommendations(commanders: DataFrame, entries: DataFrame,
                         cat: DataFrame) -> DataFrame:
    """Best-scored row per commander and card, with catalog text, ordered by score."""
    return order_card_recommendations(card_recommendations_unordered(commanders, entries, cat))


def card_name_lookup(commanders: DataFrame, entries: DataFrame, cat: DataFrame) -> DataFrame:
    """Every recommendation row with catalog text by exact name; fans out on repeats."""
    recs = commander_card_recs(commanders, entries).select(
        "commander_oracle_id", "card_name", "recommendation_type")
    k = stg_oracle_cards(cat).select(F.col("name").alias("card_name"),
                                     F.col("oracle_id").alias("catalog_oracle_id"),
                                     "mana_cost", "oracle_text", "rarity")
    return recs.join(k, "card_name", "left").select(
        "commander_oracle_id", "card_name", "recommendation_type", "catalog_oracle_id",
        "mana_cost", "oracle_text", "rarity")


def stg_commanders(commanders: DataFrame, cat: DataFrame) -> DataFrame:
    """Commanders with catalog attributes by ``oracle_id``; unmatched keep nulls."""
    stg = stg_oracle_cards(cat).where(F.col("oracle_id").isNotNull()).select(
        "oracle_id", "mana_cost", "cmc", "type_line", "oracle_text", "power", "toughness",
        "rarity", "set_code", "set_name", "edhrec_rank")
    return (commanders.select("oracle_id", "name", "_dlt_id")
            .join(stg, "oracle_id", "left")
            .select("oracle_id", "name", "_dlt_id", "mana_cost", "cmc", "type_line",
                    "oracle_text", "power", "toughness", "rarity", "set_code", "set_name",
                    "edhrec_rank"))


def commander_stats(recs: DataFrame) -> DataFrame:
    """Per commander: distinct cards, distinct high-synergy cards, mean score.

    Two aggregation steps replace two ``COUNT(DISTINCT)``s: first one row per
    (commander, card) carrying the score sum and count and a high-synergy
    flag, then one row per commander.  Both steps aggregate map-side, so the
    commander holding a tenth of all rows is reduced before any shuffle.
    The mean reads every row, before de-duplication: a card in three lists
    counts three times.
    """
    per_card = (recs.groupBy("commander_oracle_id", "card_name")
                .agg(F.sum("synergy_score").alias("s"),
                     F.count("synergy_score").alias("c"),
                     F.max((F.col("recommendation_type") == "high_synergy").cast("int"))
                     .alias("hs")))
    return (per_card.groupBy("commander_oracle_id")
            .agg(F.count("card_name").alias("num_recommended_cards"),
                 F.count(F.when((F.col("hs") == 1) & F.col("card_name").isNotNull(),
                                F.lit(1))).alias("num_high_synergy_cards"),
                 F.sum("s").alias("s"), F.sum("c").alias("c"))
            .select(F.col("commander_oracle_id").alias("oracle_id"),
                    "num_recommended_cards", "num_high_synergy_cards",
                    F.when(F.col("c") > 0, round_half_away(F.col("s") / F.col("c"), 4))
                    .alias("avg_synergy_score")))


def commander_recommendations_unordered(commanders: DataFrame, entries: DataFrame,
                                        cat: DataFrame,
                                        group_filter: Column | None = None) -> DataFrame:
    """The commander mart without its final sort.

    ``group_filter`` (on the nine descriptive columns) is applied to the
    commander groups *before* any list row is read: only list rows of the
    kept commanders are joined and aggregated, so asking for a handful of
    commanders never aggregates the whole list table.
    """
    groups = commander_groups(commanders, cat)
    if group_filter is not None:
        groups = groups.where(group_filter)
        commanders = commanders.join(groups.select("oracle_id").distinct(), "oracle_id",
                                     "left_semi")
    return with_commander_stats(groups, commander_stats(commander_card_recs(commanders, entries)))


def commander_groups(commanders: DataFrame, cat: DataFrame) -> DataFrame:
    """The nine descriptive columns of every commander, rows repeated."""
    return stg_commanders(commanders, cat).select(
        "oracle_id", F.col("name").alias("commander_name"), "mana_cost", "cmc", "type_line",
        "oracle_text", "rarity", "edhrec_rank", "set_name")


def with_commander_stats(groups: DataFrame, stats: DataFrame) -> DataFrame:
    """The commander mart: distinct groups with their counts, 0 where there are none."""
    return (groups.distinct().join(stats, "oracle_id", "left")
            .select(*COMMANDER_GROUP,
                    F.coalesce("num_recommended_cards", F.lit(0)).cast("bigint")
                    .alias("num_recommended_cards"),
                    F.coalesce("num_high_synergy_cards", F.lit(0)).cast("bigint")
                    .alias("num_high_synergy_cards"),
                    "avg_synergy_score"))


def order_commander_recommendations(df: DataFrame) -> DataFrame:
    """Most played first (lowest rank), unranked commanders last."""
    return df.orderBy(F.asc_nulls_last("edhrec_rank"), *[c for c in COMMANDER_GROUP if c != "edhrec_rank"])


def commander_recommendations(commanders: DataFrame, entries: DataFrame,
                              cat: DataFrame) -> DataFrame:
    """One summary row per commander, with counts and mean synergy, by popularity."""
    return order_commander_recommendations(
        commander_recommendations_unordered(commanders, entries, cat))


def rate_anomalies(commanders: DataFrame, entries: DataFrame) -> DataFrame:
    """Recommendation rows whose inclusion rate is missing or above one."""
    n, d = F.col("num_decks"), F.col("potential_decks")
    issue = (F.when(n.isNull() | d.isNull(), F.lit("missing_count"))
             .when(d <= 0, F.lit("no_denominator"))
             .when(n > d, F.lit("rate_above_one")))
    return (commander_card_recs(commanders, entries)
            .select("commander_oracle_id", "card_name", "recommendation_type", "num_decks",
                    "potential_decks", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def multi_list_cards(commanders: DataFrame, entries: DataFrame) -> DataFrame:
    """Cards recommended in several sections of one commander, sections in priority order."""
    tags = F.array(*[F.lit(t) for t in SECTION_TAGS])
    recs = commander_card_recs_ranked(commanders, entries).where(F.col("card_name").isNotNull())
    return (recs.groupBy("commander_oracle_id", "card_name")
            .agg(F.array_sort(F.collect_set("list_priority")).alias("p"))
            .where(F.size("p") >= 2)
            .select("commander_oracle_id", "card_name",
                    F.transform("p", lambda i: F.element_at(tags, i)).alias("lists"),
                    F.size("p").cast("int").alias("n_lists")))


def missing_lists_report(commanders: DataFrame, entries: DataFrame) -> DataFrame:
    """Per commander, the known sections with no rows for it, in priority order."""
    present = (tagged_list_rows(entries).groupBy("parent_id")
               .agg(F.collect_set("list_priority").alias("present")))
    all_prio = F.sequence(F.lit(1), F.lit(len(SECTION_TAGS)))
    tags = F.array(*[F.lit(t) for t in SECTION_TAGS])
    cmd = commanders.select("_dlt_id", "oracle_id", "name").dropDuplicates(["_dlt_id"])
    missing = F.transform(
        F.filter(all_prio, lambda p: ~F.coalesce(F.array_contains(F.col("present"), p),
                                                 F.lit(False))),
        lambda p: F.element_at(tags, p))
    return (cmd.join(present, cmd["_dlt_id"] == present["parent_id"], "left")
            .select("_dlt_id", "oracle_id", "name", missing.alias("missing"))
            .where(F.size("missing") > 0))


def commanders_without_lists(commanders: DataFrame, entries: DataFrame) -> DataFrame:
    """Commanders with no row in any of the twelve known sections."""
    parents = tagged_list_rows(entries).select(F.col("parent_id").alias("_dlt_id")).distinct()
    return (commanders.select("oracle_id", "name", "_dlt_id")
            .join(parents, "_dlt_id", "left_anti")
            .select("oracle_id", "name", "_dlt_id"))


def approx_recommended_cards(commanders: DataFrame, entries: DataFrame,
                             rsd: float = 0.01) -> DataFrame:
    """Estimated distinct cards per commander (HyperLogLog++, relative sd ``rsd``).

    The sketch is built map-side and merged after the shuffle, so the cost per
    commander is a fixed-size register array however many rows it has.
    """
    return (commander_card_recs(commanders, entries)
            .groupBy("commander_oracle_id")
            .agg(F.approx_count_distinct("card_name", rsd).alias("approx_cards")))
