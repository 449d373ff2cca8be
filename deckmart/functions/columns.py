"""Column expressions used across the jobs.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column | str, digits: int = 4) -> Column:
    """Round a double to ``digits`` places, halves away from zero, in double precision.

    ``F.round(x, 4)`` rounds the shortest decimal text of the double, so
    57/800 (stored as 0.071249999...) becomes 0.0713.  This scales by
    10^digits in double arithmetic, rounds to an integer and scales back, as
    SQL engines round doubles: 57/800 gives 0.0712.  A ratio whose scaled
    product lands exactly on a half (3/160 * 10^4 = 187.5) rounds away from
    zero, 0.0188.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** digits)
    return F.round(c * F.lit(scale)) / F.lit(scale)


def normalize_header(col: Column | str) -> Column:
    """Lower-case a section header and turn each space into ``_``; nothing is trimmed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(F.lower(c), F.lit(" "), F.lit("_"))


def child_table_name(list_field: Column | str, header: Column | str) -> Column:
    """``commanders__<list_field>__<normalised header>``, the child table of a section."""
    f = F.col(list_field) if isinstance(list_field, str) else list_field
    return F.concat(F.lit("commanders__"), f, F.lit("__"), normalize_header(header))


def json_value_text(col: Column | str) -> Column:
    """The JSON text of a scalar value (``"a\\"b"``, ``12``, ``null``)."""
    c = F.col(col) if isinstance(col, str) else col
    wrapped = F.to_json(F.struct(c.alias("v")), {"ignoreNullFields": "false"})
    return F.regexp_extract(wrapped, r'(?s)^\{"v":(.*)\}$', 1)


def json_array_text(*cols: Column | str) -> Column:
    """A JSON array text of mixed scalar values, e.g. ``["Atraxa","top_cards",0]``."""
    parts = [json_value_text(c) for c in cols]
    return F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]"))


def stable_id(*cols: Column | str) -> Column:
    """A row id that depends only on the given key values.

    The key is serialised as JSON before hashing, so ``(a, null)`` and
    ``(null, a)`` stay distinct (concatenation or ``xxhash64`` would skip the
    nulls and collide); the same key gives the same id in every run and under
    any partitioning.
    """
    return F.sha2(json_array_text(*cols), 256)


def contains_all(col: Column | str, needles: Sequence[str]) -> Column:
    """True when ``col`` holds every needle as an exact, case-sensitive substring.

    An empty list keeps every row; a null value fails any non-empty list.
    """
    c = F.col(col) if isinstance(col, str) else col
    if not needles:
        return F.lit(True)
    cond = None
    for needle in needles:
        term = F.coalesce(c.contains(F.lit(needle)), F.lit(False))
        cond = term if cond is None else (cond & term)
    return cond
