"""Column expressions shared by the operators."""

from deckmart.functions.columns import (
    child_table_name,
    contains_all,
    json_array_text,
    normalize_header,
    round_half_away,
    stable_id,
)
