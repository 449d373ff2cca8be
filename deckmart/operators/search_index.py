"""An inverted index over the stored commander mart: from pieces of text to commanders.

Mana costs and type lines are cut into all their pieces of three characters; a mana symbol such
as ``{G}`` is one.  A commander can only hold a text if it has all of the text's pieces, so the
index names the few mart rows to be compared exactly.  Its files are ordered by piece, and
neither list entries nor the catalog are read for a question.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmart.functions import contains_all

PIECE = 3
FIELDS = ("mana_cost", "type_line")


def _pieces(field: str) -> Column:
    """The different pieces of a text, marked with its field; none for null or short texts."""
    text = F.col(field)
    starts = F.when(F.length(text) >= PIECE, F.sequence(F.lit(1), F.length(text) - PIECE + 1))
    cut = F.transform(starts, lambda k: F.concat(F.lit(f"{field}:"), F.substring(text, k, F.lit(PIECE))))
    return F.coalesce(F.array_distinct(cut), F.array().cast("array<string>"))


def commander_index(mart: DataFrame) -> DataFrame:
    """``(piece, oracle_id)`` for every piece of the indexed fields of a commander."""
    return mart.select(F.explode(F.concat(*map(_pieces, FIELDS))).alias("piece"), "oracle_id").distinct()


def find_in_mart(mart: DataFrame, index: DataFrame, wanted: Mapping[str, Sequence[str]]) -> DataFrame:
    """Mart rows whose fields hold every wanted text, as exact, case-sensitive substrings.

    Texts shorter than a piece are only compared.  Without texts, every row is kept.
    """
    pieces = {f"{field}:{text[k:k + PIECE]}" for field, texts in wanted.items() for text in texts
              for k in range(len(text) - PIECE + 1)}
    if pieces:
        able = (index.where(F.col("piece").isin(sorted(pieces))).groupBy(F.col("oracle_id").alias("_able"))
                .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == len(pieces)))
        mart = mart.join(able, F.col("oracle_id").eqNullSafe(F.col("_able")), "left_semi")
    for field, texts in wanted.items():
        mart = mart.where(contains_all(field, texts))
    return mart
