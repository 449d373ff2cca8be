"""Card questions, commander profiles and the commander history.  All rows are made up."""

from __future__ import annotations

import json

import pytest
from deckmart.operators import profiles
from deckmart.operators.cards import resolve_unknown_cards, suggest_unlisted_cards
from deckmart.plans import enrichment, history
from deckmart.schemas import BULK_CARD
from deckmart.sinks.table_store import TableStore
from deckmart.sources import tables
from tests.builders import COMMANDERS_DDL, ENTRIES_DDL, bulk_card


def test_suggestions_compare_colours_before_candidates_are_grouped(spark, capsys):
    sets = spark.createDataFrame([("a", "Shared"), ("b", "Shared"), ("b", "Green"), ("b", "Blue")],
                                 "commander_oracle_id string, card_name string")
    close = spark.createDataFrame([("a", "b", 0.25)],
                                  "commander_oracle_id string, similar_oracle_id string, similarity double")
    bulk = spark.createDataFrame([("a", "Aster", ["G"]), ("1", "Green", ["G"]), ("2", "Blue", ["U", "G"])],
                                 "oracle_id string, name string, color_identity array<string>")
    found = suggest_unlisted_cards(close, sets, spark.createDataFrame([("a", "Aster")], "oracle_id string, name string"), bulk)
    assert [tuple(r) for r in found.collect()] == [("a", "Green", 1, 0.25)]
    found.explain()
    plan = capsys.readouterr().out  # from the result down to the scans
    assert 0 < plan.index("sum(similarity") < plan.index("exists(identities")


def test_unknown_cards_by_reason(spark):
    cards = [bulk_card("1", "Jötun Grunt"), bulk_card("2", "Æther Vial"), bulk_card("3", "Old Ban", legal="banned"),
             bulk_card("4", "JOTUN  grunt")]
    names = ["jotun grunt ", "Jötun Grunt", "Aether Vial", "OLD BAN", "Æther Vial", None]
    entries = [(f"e{k}", "r", k, "top_cards", "Top Cards", n, None, 1, 2, 0.1, 1.0, None) for k, n in enumerate(names)]
    root = [("c", "Aster", "p") + (None,) * 14 + ("r",)]
    got = resolve_unknown_cards(spark.createDataFrame(root, COMMANDERS_DDL), spark.createDataFrame(entries, ENTRIES_DDL),
                                spark.createDataFrame(cards, BULK_CARD)).collect()
    both = ["JOTUN  grunt", "Jötun Grunt"]
    assert {r.card_name: (r.reason, r.catalog_names, r.commanders) for r in got} == {
        "jotun grunt ": ("spelling", both, 1), "Jötun Grunt": ("spelling", both, 1),
        "Aether Vial": ("unknown", [], 1), "OLD BAN": ("excluded", [], 1)}


@pytest.mark.parametrize("text,want", [
    (None, None), ("", None), ("[1]", None), ('{"rank": 1', None), ('{"rank": NaN}', None), ("{} {}", None),
    ('{"rank": 12.0, "salt": "1.5", "avg_price": "$3", "num_decks": "7"}', (7, 12, None, 1.5, None)),
    ('{"rank": 1.5, "num_decks": 1e30, "avg_price": 1e999, "salt": true, "themes": {}}', (None,) * 5),
    ('{"rank": 1e3, "num_decks": 9223372036854775807, "salt": " 1", "themes": [{"value": 5, "slug": "a"}, 3]}',
     (2**63 - 1, 1000, None, None, [{"value": None, "slug": "a", "count": None}, None])),
])
def test_profile_values(text, want):
    got = profiles.commander_profile(text)
    assert got["readable"] == (want is not None)
    if want:
        assert tuple(got[k] for k in ("num_decks", "rank", "avg_price", "salt", "themes")) == want


def test_profiles_are_loaded_and_unreadable_replies_kept(spark, data_dir, tmp_path):
    for _ in range(2):
        got = enrichment.load_commander_profiles(spark, data_dir, str(tmp_path)).collect()
    rows = tables.commanders(spark, data_dir).collect()

    def readable(text):
        try:
            return isinstance(json.loads(text or ""), dict)
        except ValueError:
            return False

    assert sorted((r._dlt_id, r.readable) for r in got) == sorted((r._dlt_id, readable(r.commander_data)) for r in rows)
    kept = TableStore(spark, str(tmp_path)).read("unreadable_replies").collect()
    assert sorted(r.commander_data for r in kept) == sorted(
        r.commander_data for r in rows if r.commander_data is not None and not readable(r.commander_data))


def test_history_over_several_loads(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    loads = [{"a": 1, "b": 2}, {"a": 1, "b": 3, "c": None}, {"a": 1, "b": 3, "c": None}, {"b": 2, "c": 5}, {"a": 1}]
    seen = []
    for number, ranks in enumerate(loads, 1):
        rows = [(i, "Name", "p", *[None] * 10, rank, *[None] * 3, f"r-{i}") for i, rank in ranks.items()] + [
            (i, "Other", None, *[None] * 10, 7, *[None] * 3, "r-0") for i in ranks] + [
            (None, "No id", "p", *[None] * 10, 7, *[None] * 3, "r-1")]
        for _ in range(2):  # recording a load once more changes nothing
            history.record_load(store, spark.createDataFrame(rows, COMMANDERS_DDL), number)
        versions = {(r.oracle_id, r.edhrec_rank, r.valid_from, r.valid_to) for r in history.read_history(store).collect()}
        # earlier versions stay, but for the end of those that were open
        assert {v[:3] for v in seen} <= {v[:3] for v in versions} and {v for v in seen if v[3]} <= versions
        seen = versions
        for n, then in enumerate(loads[:number], 1):
            assert {v[0]: v[1] for v in versions if v[2] <= n and (v[3] is None or v[3] > n)} == then
    assert len(versions) == 7
    with pytest.raises(ValueError, match="already recorded"):
        history.record_load(store, spark.createDataFrame([], COMMANDERS_DDL), len(loads))
