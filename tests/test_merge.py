"""Merged crawls equal a full rebuild; ranking in ranges equals row numbers.  All rows are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from deckmart.operators import recommendations as recs
from deckmart.operators.catalog import catalog
from deckmart.plans import merge
from deckmart.schemas import BULK_CARD
from tests.builders import ENTRIES_DDL, bulk_card

LISTS = [("top_cards", "Top Cards"), ("high_synergy_cards", "High Synergy Cards"), ("new_cards", "New Cards")]


def crawl(spark, rng, ids, label):
    """Commander rows for these card ids, and random list entries for each."""
    roots = [(f"{label}-{k}", i, f"Name {i}", f"p-{i}-{k}") for k, i in enumerate(ids)]
    entries = []
    for root, *_ in roots:
        for n in range(rng.randint(0, 12)):
            field, header = rng.choice(LISTS)
            entries.append((f"{root}-e{n}", root, n, field, header, rng.choice(["Ring", "Bolt", "Twin", None]),
                            "x", rng.randint(0, 9), 9, rng.choice([None, 0.25, 0.5, -0.5]), 1.0, "Artifact"))
    return (spark.createDataFrame(roots, "_dlt_id string, oracle_id string, name string, scryfall_id string"),
            spark.createDataFrame(entries, ENTRIES_DDL))


def rows(df):
    return sorted(map(repr, df.collect()))


def assert_rebuilt(loads, cat):
    """Both kept marts equal those built anew from the merged tables."""
    tables = loads.read("commanders"), loads.read("list_entries").drop("commander_oracle_id"), cat
    assert rows(loads.read("card_recommendations")) == rows(recs.card_recommendations_unordered(*tables))
    assert rows(loads.commander_recommendations(cat)) == rows(recs.commander_recommendations_unordered(*tables))


def test_merges_equal_a_full_rebuild(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merge, "MAX_LAYERS", 2)
    rng = random.Random(1)
    cards = [bulk_card(i, f"Name {i}", commander=True) for i in "abcde"] + [bulk_card("k", "Ring")]
    cat = catalog(spark.createDataFrame(cards, BULK_CARD))
    loads = merge.LayeredLoads(spark, str(tmp_path / "loads"))
    loads.merge(*crawl(spark, rng, ["a", "b", "c", "c", None], "first"), cat)
    for label, ids in (("second", ["b", "d", None]), ("third", ["b", "e"])):
        changed = crawl(spark, rng, ids, label)
        loads.merge(*changed, cat)
        assert {r["_dlt_id"] for r in loads.read("commanders").where(F.col("oracle_id") == "b").collect()} == {f"{label}-0"}
    assert_rebuilt(loads, cat)
    before = rows(loads.read("card_recommendations"))
    loads.merge(*changed, cat)
    assert rows(loads.read("card_recommendations")) == before


def test_failed_merge_leaves_the_loaded_tables(spark, tmp_path):
    cat = catalog(spark.createDataFrame([bulk_card("a", "Name a", commander=True)], BULK_CARD))
    loads = merge.LayeredLoads(spark, str(tmp_path / "loads"))
    commanders, entries = crawl(spark, random.Random(2), ["a"], "first")
    loads.merge(commanders, entries, cat)
    before = rows(loads.read("commanders"))
    commanders, entries = crawl(spark, random.Random(3), ["a", "b", "c"], "second")
    broken = entries.withColumn("name", F.raise_error(F.lit("made-up failure")).cast("string"))
    with pytest.raises(Exception, match="made-up failure"):
        loads.merge(commanders, broken, cat)
    assert rows(loads.read("commanders")) == before


def test_crawl_in_the_tables_is_merged(spark, sf0001):
    mart = merge.merge_new_crawl(spark, sf0001)
    flags = {r["refreshed"] for r in mart.collect()}
    assert flags == {True, False}


def test_one_large_group_is_numbered_over_several_ranges(spark):
    data = spark.range(20_000).select(
        F.when(F.col("id") % 10 < 8, F.lit(None)).otherwise(F.col("id") % 3).alias("g"),
        (F.hash("id") % 5000).alias("score"), "id")
    order = [F.desc_nulls_last("score"), F.asc("id")]
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        got = recs.numbered(data, ["g"], order, "rn").collect()
    finally:
        spark.conf.set(merging, before)
    want = data.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order))).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, want))
