"""Declared schemas and the fixed recommendation-section table.

The raw inputs are JSON documents with no declared types, so every column a
job reads is declared here; only free-form payloads (``commander_data``) are
left as text and parsed on demand.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S, D, L, B = T.StringType(), T.DoubleType(), T.LongType(), T.BooleanType()

CARD_DETAILS = T.StructType([T.StructField("commander", B)])

# One element of the bulk card array, as landed by the card source.
BULK_CARD = T.StructType([
    T.StructField("id", S), T.StructField("oracle_id", S), T.StructField("object", S),
    T.StructField("name", S), T.StructField("lang", S), T.StructField("released_at", T.DateType()),
    T.StructField("uri", S), T.StructField("scryfall_uri", S), T.StructField("layout", S),
    T.StructField("mana_cost", S), T.StructField("cmc", D), T.StructField("type_line", S),
    T.StructField("oracle_text", S), T.StructField("power", S), T.StructField("toughness", S),
    T.StructField("colors", T.ArrayType(S)), T.StructField("color_identity", T.ArrayType(S)),
    T.StructField("keywords", T.ArrayType(S)),
    T.StructField("legalities", T.MapType(S, S)), T.StructField("games", T.ArrayType(S)),
    T.StructField("reserved", B), T.StructField("game_changer", B), T.StructField("foil", B),
    T.StructField("nonfoil", B), T.StructField("oversized", B), T.StructField("promo", B),
    T.StructField("reprint", B), T.StructField("variation", B),
    T.StructField("set_id", S), T.StructField("set", S), T.StructField("set_name", S),
    T.StructField("set_type", S), T.StructField("set_uri", S), T.StructField("set_search_uri", S),
    T.StructField("scryfall_set_uri", S), T.StructField("rulings_uri", S),
    T.StructField("prints_search_uri", S), T.StructField("collector_number", S),
    T.StructField("digital", B), T.StructField("rarity", S), T.StructField("artist", S),
    T.StructField("story_spotlight", B), T.StructField("edhrec_rank", L),
    T.StructField("card_details", CARD_DETAILS),
])

# The 36 fields the catalog loader keeps, in table order; ``id`` is stored as
# ``scryfall_id``.
CATALOG_FIELDS = [
    "oracle_id", "name", "id", "lang", "released_at", "uri", "scryfall_uri", "mana_cost",
    "cmc", "type_line", "oracle_text", "power", "toughness", "reserved", "game_changer",
    "foil", "nonfoil", "oversized", "promo", "reprint", "variation", "set_id", "set",
    "set_name", "set_type", "set_uri", "set_search_uri", "scryfall_set_uri", "rulings_uri",
    "prints_search_uri", "collector_number", "digital", "rarity", "artist",
    "story_spotlight", "edhrec_rank",
]

# Columns of the catalog staging view, in order (``set`` becomes ``set_code``).
STG_ORACLE_CARDS = [
    "oracle_id", "name", "mana_cost", "cmc", "type_line", "oracle_text", "power",
    "toughness", "rarity", "set_code", "set_name", "set_type", "released_at", "artist",
    "edhrec_rank", "reserved", "game_changer",
]

# One element of a recommendation list inside an API reply.  Numbers are read
# as text first because replies sometimes quote them; they are cast afterwards.
LIST_ELEMENT_TEXT = T.StructType([
    T.StructField("name", S), T.StructField("sanitized", S),
    T.StructField("num_decks", S), T.StructField("potential_decks", S),
    T.StructField("synergy", S), T.StructField("cmc", S), T.StructField("type_line", S),
])

MANIFEST_ENTRY = T.StructType([
    T.StructField("object", S), T.StructField("id", S), T.StructField("type", S),
    T.StructField("updated_at", T.TimestampType()), T.StructField("uri", S),
    T.StructField("name", S), T.StructField("description", S), T.StructField("size", L),
    T.StructField("download_uri", S), T.StructField("content_type", S),
    T.StructField("content_encoding", S),
])


@dataclass(frozen=True)
class Section:
    """A recommendation list the marts read: payload field, child-table header, tag."""

    priority: int
    list_field: str
    header: str
    tag: str

    @property
    def method(self) -> str:
        return "get_" + self.list_field

    @property
    def child_table(self) -> str:
        return f"commanders__{self.list_field}__{self.header}"


# The twelve sections, in priority order (the order the lists are stacked in,
# which also breaks ties between equally scored rows): payload field,
# normalised section header, recommendation tag.
SECTIONS = [
    Section(1, "high_synergy_cards", "high_synergy_cards", "high_synergy"),
    Section(2, "top_cards", "top_cards", "top_cards"),
    Section(3, "top_creatures", "creatures", "creature"),
    Section(4, "top_instants", "instants", "instant"),
    Section(5, "top_sorceries", "sorceries", "sorcery"),
    Section(6, "top_enchantments", "enchantments", "enchantment"),
    Section(7, "top_artifacts", "utility_artifacts", "utility_artifact"),
    Section(8, "top_mana_artifacts", "mana_artifacts", "mana_artifact"),
    Section(9, "top_planeswalkers", "planeswalkers", "planeswalker"),
    Section(10, "top_utility_lands", "utility_lands", "utility_land"),
    Section(11, "top_lands", "lands", "land"),
    Section(12, "new_cards", "new_cards", "new_card"),
]
SECTION_TAGS = [s.tag for s in SECTIONS]

# The thirteen enrichment API methods: commander statistics plus one per
# list payload.
COMMANDER_DATA_METHOD = "get_commander_data"
LIST_METHODS = [
    "get_new_cards", "get_high_synergy_cards", "get_top_cards", "get_top_creatures",
    "get_top_instants", "get_top_sorceries", "get_top_enchantments", "get_top_artifacts",
    "get_top_mana_artifacts", "get_top_planeswalkers", "get_top_utility_lands",
    "get_top_lands",
]
API_METHODS = [COMMANDER_DATA_METHOD] + LIST_METHODS

# Output columns of enrich_rows: one text column per method, named without
# the ``get_`` prefix.
ENRICHED_COLUMNS = ["commander_data", "new_cards", "high_synergy_cards", "top_cards",
                    "top_creatures", "top_instants", "top_sorceries", "top_enchantments",
                    "top_artifacts", "top_mana_artifacts", "top_planeswalkers",
                    "top_utility_lands", "top_lands"]

# Columns of the card mart, in order.
CARD_RECOMMENDATIONS = [
    "commander_oracle_id", "commander_name", "card_name", "card_slug", "mana_cost",
    "oracle_text", "rarity", "cmc", "type_line", "inclusion_rate", "synergy_score",
    "recommendation_type", "num_decks", "potential_decks",
]

# Columns of the commander mart, in order; the first nine are its grouping key.
COMMANDER_GROUP = ["oracle_id", "commander_name", "mana_cost", "cmc", "type_line",
                   "oracle_text", "rarity", "edhrec_rank", "set_name"]
COMMANDER_RECOMMENDATIONS = COMMANDER_GROUP + [
    "num_recommended_cards", "num_high_synergy_cards", "avg_synergy_score"]
