"""Search queries equal filtering the full marts (they only restrict work earlier)."""

from __future__ import annotations

from pyspark.sql import functions as F

from deckmart.functions import contains_all
from deckmart.plans import marts, search


def rows(df):
    return [repr(tuple(r)) for r in df.collect()]


def test_cards_for_commander(spark, data_dir):
    full = marts.card_recommendations(spark, data_dir)
    default = search.cards_for_commander(spark, data_dir)
    name = default.first().commander_name
    assert rows(default) == rows(full.where(F.col("commander_name") == name))
    assert search.cards_for_commander(spark, data_dir, "No Such Commander").count() == 0


def test_new_cards_for_commander(spark, data_dir):
    got = search.new_cards_for_commander(spark, data_dir)
    recs = marts.commander_card_recs(spark, data_dir).where("recommendation_type = 'new_card'")
    name = search.cards_for_commander(spark, data_dir).first().commander_name
    full = marts.card_recommendations(spark, data_dir).where(F.col("commander_name") == name)
    keys = {(r.commander_oracle_id, r.card_name) for r in recs.collect()}
    want = [r for r in full.collect() if (r.commander_oracle_id, r.card_name) in keys]
    assert rows(got) == [repr(tuple(r)) for r in want]


def test_commander_filters(spark, data_dir):
    full = marts.commander_recommendations(spark, data_dir)
    for symbols in (["{G}"], ["{W}", "{U}"], []):
        got = search.commanders_by_mana_symbol(spark, data_dir, symbols)
        want = full.where(contains_all("mana_cost", symbols))
        assert sorted(rows(got)) == sorted(rows(want))
    for text in ("Elf", "Planeswalker"):
        got = search.commanders_by_type(spark, data_dir, text)
        want = full.where(F.coalesce(F.col("type_line").contains(text), F.lit(False)))
        assert sorted(rows(got)) == sorted(rows(want))


def test_find_commanders_top_k(spark, data_dir):
    full = marts.commander_recommendations(spark, data_dir).where(
        contains_all("mana_cost", ["{G}"]) & F.coalesce(F.col("type_line").contains("Creature"),
                                                       F.lit(False)))
    want = full.orderBy(F.asc_nulls_last("edhrec_rank"), "oracle_id", "commander_name") \
        .limit(20).collect()
    got = search.find_commanders(spark, data_dir).collect()
    assert [r.position for r in got] == list(range(1, len(want) + 1))
    assert [tuple(r)[1:] for r in got] == [tuple(r) for r in want]


def test_color_filtered_card_recs(spark, data_dir):
    chosen = {r.oracle_id for r in search.commanders_by_mana_symbol(
        spark, data_dir, ["{W}", "{U}"]).collect()}
    full = marts.card_recommendations(spark, data_dir)
    want = [r for r in full.collect() if r.commander_oracle_id in chosen]
    got = search.color_filtered_card_recs(spark, data_dir).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, map(tuple, want)))


def test_default_commander_has_most_entries(spark, data_dir):
    from tests.oracle import run_sql
    _, rows_ = run_sql("""
        SELECT c.name, count(*) AS n
        FROM commander_list_entries e JOIN commanders c ON c._dlt_id = e._dlt_parent_id
        GROUP BY c.name ORDER BY n DESC, c.name LIMIT 1""", data_dir)
    got = {r.commander_name for r in search.cards_for_commander(spark, data_dir).collect()}
    assert got == {rows_[0]["name"]}
