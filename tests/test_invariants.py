"""Invariants between the marts, partitioning independence and plan shape."""

from __future__ import annotations

from pyspark.sql import functions as F

from deckmart.operators import recommendations as recs
from deckmart.operators.catalog import catalog
from deckmart.plans import lists, marts


def _inputs(spark, d):
    return (spark.read.parquet(f"{d}/commanders.parquet"),
            spark.read.parquet(f"{d}/commander_list_entries.parquet"),
            catalog(spark.read.parquet(f"{d}/bulk_cards.parquet")))


def test_card_rows_per_commander_equal_distinct_cards(spark, data_dir):
    card = marts.card_recommendations(spark, data_dir)
    per = {r.commander_oracle_id: r.n for r in
           card.where(F.col("card_name").isNotNull()).groupBy("commander_oracle_id")
           .agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in marts.commander_recommendations(spark, data_dir).collect():
        assert per.get(r.oracle_id, 0) == r.num_recommended_cards
        assert r.num_high_synergy_cards <= r.num_recommended_cards


def test_marts_do_not_depend_on_partitioning(spark, sf001):
    c, e, k = _inputs(spark, sf001)
    base = sorted(map(repr, map(tuple, recs.card_recommendations(c, e, k).collect())))
    shuffled = recs.card_recommendations(c.repartition(5), e.repartition(13, "name"),
                                         k.repartition(3))
    assert sorted(map(repr, map(tuple, shuffled.collect()))) == base
    base_cmd = sorted(map(repr, map(tuple, recs.commander_recommendations(c, e, k).collect())))
    shuffled_cmd = recs.commander_recommendations(c.repartition(2), e.repartition(11), k)
    assert sorted(map(repr, map(tuple, shuffled_cmd.collect()))) == base_cmd


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_models_run_without_python(spark, sf001):
    for df in (marts.commander_card_recs(spark, sf001),
               marts.card_recommendations_frame(spark, sf001),
               marts.commander_recommendations_frame(spark, sf001)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan


def test_preview_limits_rows_before_the_shuffle(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(lists.preview_child_rows(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(marts.commander_card_recs(spark, sf001))
    assert "oracle_text" not in plan and "commander_data" not in plan
