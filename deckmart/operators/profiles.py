"""Typed profiles out of the free-form commander replies."""

from __future__ import annotations

import re
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deckmart.operators.nested import JsonNumber, parse_json_object

THEME = T.StructType().add("value", "string").add("slug", "string").add("count", "long")
PROFILE = (T.StructType().add("readable", "boolean").add("num_decks", "long").add("rank", "long")
           .add("avg_price", "double").add("salt", "double").add("themes", T.ArrayType(THEME)))
_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def _real(value) -> float | None:
    """A JSON number, or a text that holds just one, as a finite double."""
    if not isinstance(value, str) or not _NUMBER.fullmatch(value):
        return None
    real = float(value)
    return real if abs(real) != float("inf") else None


def _whole(value) -> int | None:
    """The same as a whole number of 64 bits; 12.0 is 12."""
    if _real(value) is None:
        return None
    exact = Decimal(value)
    fits = -2**63 <= exact < 2**63 and exact == exact.to_integral_value()
    return int(exact) if fits else None


def _text(value) -> str | None:
    if not isinstance(value, str) or isinstance(value, JsonNumber):
        return None
    return value.encode("utf-8", "backslashreplace").decode()


def commander_profile(text: str | None) -> dict:
    """The profile in one reply; absent and unfit values are None."""
    reply = parse_json_object(text)
    if reply is None:
        return dict.fromkeys(PROFILE.names) | {"readable": False}
    themes = reply.get("themes")
    return {
        "readable": True, "num_decks": _whole(reply.get("num_decks")), "rank": _whole(reply.get("rank")),
        "avg_price": _real(reply.get("avg_price")), "salt": _real(reply.get("salt")),
        "themes": [{"value": _text(t.get("value")), "slug": _text(t.get("slug")), "count": _whole(t.get("count"))}
                   if isinstance(t, dict) else None for t in themes] if isinstance(themes, list) else None}


@F.pandas_udf(T.ArrayType(PROFILE))
def _profiles(texts: pd.Series) -> pd.Series:
    return pd.Series([[commander_profile(t)] for t in texts])


def commander_profiles(commanders: DataFrame) -> DataFrame:
    """Every commander row with its typed profile, and the reply itself."""
    return commanders.select("oracle_id", "name", "_dlt_id", "commander_data",
                             F.explode(_profiles("commander_data")).alias("p")).select(
        "oracle_id", "name", "_dlt_id", "p.*", "commander_data")
