"""Rounding to 4 places, halves away from zero, computed in double precision."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from deckmart.functions import round_half_away


def test_ratios_round_like_sql_double_rounding(spark):
    pairs = (spark.range(1, 401).withColumnRenamed("id", "d")
             .join(spark.range(0, 401).withColumnRenamed("id", "n"), F.col("n") <= F.col("d")))
    got = {(r.n, r.d): r.r for r in pairs.select(
        "n", "d", round_half_away(F.col("n").cast("double") / F.col("d").cast("double"), 4)
        .alias("r")).collect()}
    want = dict(((n, d), r) for n, d, r in duckdb.sql(
        "SELECT n, d, round(n::DOUBLE / d, 4) + 0.0 FROM range(1, 401) t(d), range(0, 401) u(n) "
        "WHERE n <= d").fetchall())
    assert got.keys() == want.keys()
    assert [k for k in got if got[k] != want[k]] == []


def test_known_values(spark):
    df = spark.createDataFrame([(57, 800), (1, 3), (2, 3), (-57, 800)], "n long, d long")
    got = [r.r for r in df.select(round_half_away(F.col("n") / F.col("d"), 4).alias("r"))
           .collect()]
    assert got == [0.0712, 0.3333, 0.6667, -0.0712]
