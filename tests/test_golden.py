"""The hand-derived worked example: ties, nulls, rounding, orphans, repeated names."""

from __future__ import annotations

import pytest

from deckmart.plans import marts, search
from tests.builders import golden_tables


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return golden_tables(spark, str(tmp_path_factory.mktemp("golden")))


def test_card_mart_golden(spark, golden):
    rows = [(r.commander_oracle_id, r.card_name, r.rarity, r.inclusion_rate, r.synergy_score,
             r.recommendation_type)
            for r in marts.card_recommendations(spark, golden).collect()]
    assert rows == [
        ("c1", "Ring", "uncommon", 0.5, 0.5, "high_synergy"),
        ("c1", "Bolt", "common", 0.3333, 0.125, "instant"),
        ("c1", "Ghost", None, None, -0.25, "land"),
        ("c3", "Twin", "rare", 0.0712, None, "creature"),
    ]


def test_commander_mart_golden(spark, golden):
    rows = [(r.oracle_id, r.edhrec_rank, r.num_recommended_cards, r.num_high_synergy_cards,
             r.avg_synergy_score)
            for r in marts.commander_recommendations(spark, golden).collect()]
    # the mean over every list row (Ring counted twice) is 0.875 / 4
    assert rows == [("c3", 5, 1, 0, None), ("c1", 20, 3, 1, 0.2188), ("c2", None, 0, 0, None)]


def test_new_cards_for_commander_uses_list_membership(spark, golden):
    rows = search.new_cards_for_commander(spark, golden, "Aster").collect()
    assert [(r.card_name, r.recommendation_type) for r in rows] == [("Bolt", "instant")]


def test_cards_for_commander_default_is_most_listed(spark, golden):
    names = {r.commander_name for r in search.cards_for_commander(spark, golden).collect()}
    assert names == {"Aster"}
    assert search.cards_for_commander(spark, golden, "Briar").count() == 0
    assert search.cards_for_commander(spark, golden, "aster").count() == 0


def test_mana_symbol_and_type_filters(spark, golden):
    wu = [r.oracle_id for r in search.commanders_by_mana_symbol(spark, golden,
                                                               ["{W}", "{U}"]).collect()]
    assert wu == ["c1"]
    assert search.commanders_by_mana_symbol(spark, golden, []).count() == 3
    elves = [r.oracle_id for r in search.commanders_by_type(spark, golden, "Elf").collect()]
    assert elves == ["c1", "c2"]
    top = search.find_commanders(spark, golden, ["{G}"], "Creature", k=1).collect()
    assert [(r.position, r.oracle_id) for r in top] == [(1, "c3")]
    recs = search.color_filtered_card_recs(spark, golden, ["{W}", "{U}"]).collect()
    assert {r.commander_oracle_id for r in recs} == {"c1"} and len(recs) == 3


def test_orphans_and_missing_lists(spark, golden):
    from deckmart.plans import lists
    orphans = [r._dlt_id for r in lists.orphan_list_rows(spark, golden).collect()]
    assert orphans == ["e7"]
    without = [r.oracle_id for r in lists.commanders_without_lists(spark, golden).collect()]
    assert without == ["c2"]
    missing = {r.oracle_id: r.missing for r in lists.missing_lists_report(spark, golden)
               .collect()}
    assert len(missing["c2"]) == 12 and missing["c2"][0] == "high_synergy"
    assert "high_synergy" not in missing["c1"] and "new_card" not in missing["c1"]
