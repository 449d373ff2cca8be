"""Streaming jobs end equal to their batch counterparts, across restarts."""

from __future__ import annotations

import datetime as dt

from deckmart.operators.catalog import catalog
from deckmart.operators.enrichment import enrich_with_retry
from deckmart.streaming.call_outcomes import run_call_outcomes
from tests.builders import CALLS_DDL


def rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def ts(minutes):
    return dt.datetime(2026, 1, 1, 12, 0) + dt.timedelta(minutes=minutes)


# Made-up call log: retries, an exhausted call, a repeated delivery and a late row.
CALLS = [
    (1, "Aster", "get_top_cards", 1, ts(0), ts(0), 503, "503 Server Error", None, 5),
    (2, "Aster", "get_top_cards", 2, ts(1), ts(1), 200, None, '{"Top Cards": []}', 5),
    (3, "Aster", "get_new_cards", 1, ts(0), ts(0), 200, None, '{"New Cards": []}', 5),
    (4, "Briar", "get_top_cards", 1, ts(0), ts(0), 429, "429 Too Many", None, 5),
    (5, "Briar", "get_top_cards", 2, ts(1), ts(1), 500, "500 Error", None, 5),
    (6, "Briar", "get_top_cards", 3, ts(2), ts(2), 502, "502 Error", None, 5),
    (3, "Aster", "get_new_cards", 1, ts(0), ts(0), 200, None, '{"New Cards": []}', 5),
    # logged hours after it was requested: arrives last but ranks first
    (7, "Cinder", "get_top_cards", 1, ts(0), ts(300), 503, "503 Server Error", None, 5),
    (8, "Cinder", "get_top_cards", 2, ts(1), ts(1), 200, None, '{"Top Cards": [{}]}', 5),
]


def land(spark, calls, folder, files):
    df = spark.createDataFrame(calls, CALLS_DDL)
    (df.repartitionByRange(files, "logged_at", "call_id")
     .write.mode("append").parquet(folder))


def test_call_outcomes_stream_equals_batch_across_restart(spark, tmp_path):
    landing, ckpt, out = (str(tmp_path / p) for p in ("landing", "ckpt", "out"))
    land(spark, CALLS[:5], landing, 2)
    run_call_outcomes(spark, landing, ckpt, out)
    land(spark, CALLS[5:], landing, 2)
    result = run_call_outcomes(spark, landing, ckpt, out)
    expected = enrich_with_retry(spark.createDataFrame(CALLS, CALLS_DDL))
    assert rows(result) == rows(expected)
    by_key = {(r.card_name, r.method): r for r in result.collect()}
    assert by_key[("Cinder", "get_top_cards")].failed_statuses == [503]
    assert by_key[("Briar", "get_top_cards")].succeeded is False
    assert by_key[("Briar", "get_top_cards")].attempts_used == 3
