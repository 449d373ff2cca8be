"""Small hand-made tables in the project's shapes, written to a folder for the jobs.

All names, ids and numbers here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from deckmart.schemas import BULK_CARD

COMMANDERS_DDL = ("oracle_id string, name string, scryfall_id string, mana_cost string, "
                  "cmc double, type_line string, oracle_text string, power string, "
                  "toughness string, rarity string, set string, set_name string, "
                  "released_at date, edhrec_rank bigint, "
                  "card_details struct<commander:boolean>, commander_data string, "
                  "_dlt_load_id string, _dlt_id string")
ENTRIES_DDL = ("_dlt_id string, _dlt_parent_id string, _dlt_list_idx bigint, "
               "list_field string, section_header string, name string, sanitized string, "
               "num_decks bigint, potential_decks bigint, synergy double, cmc double, "
               "type_line string")
CALLS_DDL = ("call_id bigint, card_name string, method string, attempt int, "
             "requested_at timestamp, logged_at timestamp, http_status int, error string, "
             "body string, elapsed_ms int")
MANIFEST_DDL = ("manifest_id bigint, fetched_at timestamp, object string, has_more boolean, "
                "data array<struct<object:string, id:string, type:string, "
                "updated_at:timestamp, uri:string, name:string, description:string, "
                "size:bigint, download_uri:string, content_type:string, "
                "content_encoding:string>>")


def bulk_card(oracle_id, name, legal="legal", games=("paper",), commander=False, rank=None,
              rarity="rare", mana_cost="{1}", type_line="Creature", card_id=None, **extra):
    """One raw card row as a dict over the declared bulk schema."""
    row = {f.name: None for f in BULK_CARD.fields}
    row.update(id=card_id or f"id-{oracle_id}", oracle_id=oracle_id, name=name,
               legalities=None if legal is None else ({"commander": legal} if legal != "absent"
                                                      else {"vintage": "legal"}),
               games=None if games is None else list(games),
               card_details={"commander": commander}, edhrec_rank=rank, rarity=rarity,
               mana_cost=mana_cost, type_line=type_line, cmc=1.0, set="tst",
               set_name="Test Set", released_at=dt.date(2024, 1, 2), lang="en")
    row.update(extra)
    return row


def golden_tables(spark: SparkSession, folder: str) -> str:
    """The worked example: three commanders, six cards, seven list rows."""
    cards = [
        bulk_card("c1", "Aster", commander=True, rank=20, mana_cost="{2}{W}{U}",
                  type_line="Legendary Creature — Elf"),
        bulk_card("c2", "Briar", commander=True, rank=None, mana_cost="{G}",
                  type_line="Legendary Creature — Elf Druid"),
        bulk_card("c3", "Cinder", games=("paper", "mtgo"), commander=True, rank=5,
                  rarity="mythic", mana_cost="{1}{G}", type_line="Legendary Creature — Dragon"),
        bulk_card("k1", "Ring", rank=1, rarity="uncommon"),
        bulk_card("k2", "Bolt", rank=2, rarity="common"),
        bulk_card("k3", "Twin", rank=3, rarity="rare"),
        bulk_card("k4", "Twin", rank=4, rarity="mythic"),
        bulk_card("x1", "Ghost", legal="banned"),
        bulk_card("x2", "Pixel", games=("arena",)),
        bulk_card("x3", "Blank", games=None),
        bulk_card("x4", "Void", legal=None),
    ]
    spark.createDataFrame(cards, BULK_CARD).write.parquet(f"{folder}/bulk_cards.parquet")
    commanders = [
        ("c1", "Aster", "id-c1", None, None, None, None, None, None, "rare", None, None, None,
         20, {"commander": True}, '{"rank": 20}', "load-1", "r1"),
        ("c2", "Briar", "id-c2", None, None, None, None, None, None, "rare", None, None, None,
         None, {"commander": True}, None, "load-1", "r2"),
        ("c3", "Cinder", "id-c3", None, None, None, None, None, None, "mythic", None, None,
         None, 5, {"commander": True}, "{}", "load-1", "r3"),
    ]
    spark.createDataFrame(commanders, COMMANDERS_DDL).write.parquet(
        f"{folder}/commanders.parquet")
    entries = [
        ("e1", "r1", 0, "high_synergy_cards", "High Synergy Cards", "Ring", "ring", 50, 100,
         0.5, 1.0, "Artifact"),
        ("e2", "r1", 0, "top_cards", "Top Cards", "Ring", "ring", 50, 100, 0.5, 1.0,
         "Artifact"),
        ("e3", "r1", 0, "top_instants", "Instants", "Bolt", "bolt", 1, 3, 0.125, 1.0,
         "Instant"),
        ("e4", "r1", 0, "new_cards", "New Cards", "Bolt", "bolt", 1, 3, None, 1.0, "Instant"),
        ("e5", "r1", 0, "top_lands", "Lands", "Ghost", "ghost", 4, 0, -0.25, 0.0, "Land"),
        ("e6", "r3", 0, "top_creatures", "Creatures", "Twin", "twin", 57, 800, None, 2.0,
         "Creature"),
        ("e7", "zz", 0, "top_lands", "Lands", "Ring", "ring", 1, 2, 0.75, 1.0, "Artifact"),
    ]
    spark.createDataFrame(entries, ENTRIES_DDL).write.parquet(
        f"{folder}/commander_list_entries.parquet")
    return folder
