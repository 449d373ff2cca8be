"""The recommendation rows and marts against their SQL statements."""

from __future__ import annotations

from pyspark.sql import functions as F

from deckmart.operators import expected_sql as ref
from deckmart.operators import recommendations
from deckmart.operators.catalog import catalog_rows
from deckmart.plans import catalog as catalog_jobs
from deckmart.plans import marts
from deckmart.sources import tables
from tests.builders import COMMANDERS_DDL
from tests.oracle import assert_same


def test_stg_oracle_cards(spark, data_dir):
    assert_same(catalog_jobs.stg_oracle_cards(spark, data_dir), ref.STG_ORACLE_CARDS_SQL,
                data_dir)


def test_commander_card_recs(spark, data_dir):
    assert_same(marts.commander_card_recs(spark, data_dir), ref.COMMANDER_CARD_RECS_SQL,
                data_dir)


def test_stg_commanders(spark, data_dir):
    assert_same(marts.stg_commanders(spark, data_dir), ref.STG_COMMANDERS_SQL, data_dir)


def test_card_name_lookup(spark, data_dir):
    assert_same(marts.card_name_lookup(spark, data_dir), ref.CARD_NAME_LOOKUP_SQL, data_dir)


def test_rank_cards_by_synergy(spark, data_dir):
    assert_same(marts.rank_cards_by_synergy(spark, data_dir), ref.RANK_CARDS_BY_SYNERGY_SQL,
                data_dir)


def test_card_recommendations(spark, data_dir):
    df = marts.card_recommendations(spark, data_dir)
    got = assert_same(df, ref.CARD_RECOMMENDATIONS_SQL, data_dir)
    # one row per (commander, card)
    keys = [(r["commander_oracle_id"], r["card_name"]) for r in got]
    assert len(keys) == len(set(keys))
    # ordered by commander, then score descending with nulls last
    prev = None
    for r in got:
        cid, score = r["commander_oracle_id"], r["synergy_score"]
        if prev is not None and prev[0] == cid:
            if prev[1] is None:
                assert score is None
            elif score is not None:
                assert score <= prev[1]
        else:
            assert prev is None or prev[0] <= cid
        prev = (cid, score)


def test_commander_recommendations(spark, data_dir):
    df = marts.commander_recommendations(spark, data_dir)
    got = assert_same(df, ref.COMMANDER_RECOMMENDATIONS_SQL, data_dir)
    assert all(r["num_high_synergy_cards"] <= r["num_recommended_cards"] for r in got)
    seen_null = False
    last = None
    for r in (row["edhrec_rank"] for row in got):
        if r is None:
            seen_null = True
            continue
        assert not seen_null, "ranked commander after an unranked one"
        assert last is None or r >= last
        last = r


def test_card_mart_plan_has_no_python(spark, sf001):
    plan = marts.card_recommendations_frame(spark, sf001)._jdf.queryExecution().executedPlan() \
        .toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_tagged_rows_keep_repeats(spark, odd):
    from deckmart.plans import lists
    n = lists.tagged_list_rows(spark, odd).count()
    entries = spark.read.parquet(f"{odd}/commander_list_entries.parquet")
    assert n <= entries.count()
    assert n > 0
    assert lists.tagged_list_rows(spark, odd).where(F.col("list_priority").isNull()).count() == 0


def test_marts_are_written_and_replaced(spark, sf0001, tmp_path):
    from deckmart.sinks.table_store import TableStore
    root = str(tmp_path / "marts")
    first = marts.card_recommendations(spark, sf0001, root)
    again = marts.card_recommendations(spark, sf0001, root)
    assert first.count() == again.count() == \
        TableStore(spark, root).read("card_recommendations").count()
    assert [r.synergy_score for r in again.collect()] == \
        [r.synergy_score for r in marts.card_recommendations_frame(spark, sf0001).collect()]
    marts.commander_recommendations(spark, sf0001, root)
    assert TableStore(spark, root).list_tables() == ["card_recommendations",
                                                     "commander_recommendations"]


def test_card_mart_rows_are_dealt_once(spark, data_dir):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")  # as with a catalog too large to send to every task
    try:
        mart = recommendations.card_recommendations_unordered(
            tables.commanders(spark, data_dir), tables.list_entries(spark, data_dir),
            catalog_rows(tables.bulk_cards(spark, data_dir)))
        plan = mart._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    assert "hashpartitioning(card_name" in plan
    assert "hashpartitioning(commander_oracle_id" not in plan


def test_prints_are_carried_only_where_they_break_ties(spark):
    rows = [("a", "p", "r1"), ("a", "p", "r2"), ("b", "p", "r3"), ("b", "q", "r4"), ("c", None, "r5"), ("c", "p", "r6"),
            (None, "p", "r7"), ("d", None, "r8")]
    root = spark.createDataFrame([(i, "Name", p, *[None] * 14, r) for i, p, r in rows], COMMANDERS_DDL)
    got = {r.parent_id: r.commander_print for r in recommendations.commander_keys(root).collect()}
    assert got == {"r1": None, "r2": None, "r3": "p", "r4": "q", "r5": None, "r6": "p", "r7": None, "r8": None}
