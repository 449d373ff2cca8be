"""Enrichment from the call log: retry rule, unnesting, ids, failure on gaps."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from deckmart.operators import enrichment as enr
from deckmart.operators.nested import (flatten_commander_data, infer_commander_data_schema,
                                       json_object_leaves)
from deckmart.plans import enrichment, marts
from deckmart.schemas import API_METHODS, BULK_CARD
from tests.builders import CALLS_DDL, bulk_card
from tests.test_streaming import CALLS


def test_retry_rule_on_small_log(spark):
    out = {(r.card_name, r.method): r for r in
           enr.enrich_with_retry(spark.createDataFrame(CALLS, CALLS_DDL)).collect()}
    first_try = out[("Aster", "get_new_cards")]
    assert (first_try.attempts_used, first_try.succeeded, first_try.failed_statuses) == \
        (1, True, [])
    second = out[("Aster", "get_top_cards")]
    assert (second.attempts_used, second.body, second.failed_statuses) == \
        (2, '{"Top Cards": []}', [503])
    exhausted = out[("Briar", "get_top_cards")]
    assert (exhausted.succeeded, exhausted.body, exhausted.failed_statuses) == \
        (False, None, [429, 500, 502])


def _as_int(v):
    return None if v is None else int(v)


def test_unnest_matches_plain_json_parse(spark, data_dir):
    outcomes = enrichment.enrich_with_retry(spark, data_dir)
    got = enr.unnest_children(outcomes)
    expected = []
    for r in outcomes.where("succeeded and method <> 'get_commander_data'").collect():
        if r.body is None:
            continue
        for header, items in json.loads(r.body).items():
            for i, e in enumerate(items or []):
                expected.append((r.card_name, r.method[4:], header, i, e.get("name"),
                                 _as_int(e.get("num_decks")), e.get("synergy")))
    got_rows = [(r.card_name, r.list_field, r.section_header, r.list_idx, r.name,
                 r.num_decks, r.synergy) for r in got.collect()]
    assert sorted(map(repr, got_rows)) == sorted(map(repr, expected))
    assert got.select("row_id").distinct().count() == got.count()


def test_stable_ids_are_deterministic_and_link(spark, sf001):
    a = enrichment.stable_row_ids(spark, sf001)
    b = enrichment.stable_row_ids(spark, sf001).repartition(7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.select("row_id").distinct().count() == a.count()
    roots = a.where("kind = 'root'")
    kids = a.where("kind = 'child' and parent_id is not null")
    assert kids.join(roots.select(F.col("row_id").alias("parent_id")), "parent_id",
                     "left_anti").count() == 0
    assert roots.where("parent_id is not null").count() == 0


def test_enrich_rows_fails_when_a_reply_is_missing(spark):
    cat = spark.createDataFrame([bulk_card("c1", "Aster", commander=True)], BULK_CARD)
    from deckmart.operators.catalog import catalog
    calls = spark.createDataFrame(CALLS, CALLS_DDL)
    with pytest.raises(Exception, match="enrichment incomplete"):
        enr.enrich_rows(catalog(cat), calls).collect()
    failed = enr.failed_enrichments(catalog(cat), calls).collect()
    assert len(failed) == len(API_METHODS) - 2
    assert {r.reason for r in failed} == {"not_called"}


def test_flatten_matches_python_walk(spark, data_dir):
    got = sorted((r._dlt_id, r.path, json.loads(r.value), r.json_type)
                 for r in enrichment.flatten_commander_data(spark, data_dir).collect())
    src = spark.read.parquet(f"{data_dir}/commanders.parquet").dropDuplicates(["_dlt_id"])
    want = []
    for r in src.collect():
        for leaf in json_object_leaves(r.commander_data) or []:
            want.append((r._dlt_id, leaf["path"], json.loads(leaf["value"]), leaf["json_type"]))
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_json_leaves_edge_cases():
    assert json_object_leaves("not json") is None
    assert json_object_leaves("[1, 2]") is None
    assert json_object_leaves("{}") == []
    leaves = {d["path"]: (d["value"], d["json_type"]) for d in
              json_object_leaves('{"a": {"b": 1.5, "c": [1]}, "d": null, "e": true}')}
    assert leaves == {"a__b": ("1.5", "number"), "a__c": ("[1]", "array"),
                      "d": ("null", "null"), "e": ("true", "boolean")}


def test_json_leaves_keep_numbers_and_escapes(spark):
    # made-up payload with half a surrogate pair, and numbers beyond a double's range
    text = r'{"half": "\ud83d é", "big": 1e400, "list": [12345678901234567890123, "é", {"k": null}]}'
    rows = spark.createDataFrame([("a", text), ("b", "[]"), ("c", '{"big": "x"}')],
                                 "_dlt_id string, commander_data string")
    got = {(r._dlt_id, r.path): (r.value, r.json_type) for r in flatten_commander_data(rows).collect()}
    assert got == {("a", "half"): (r'"\ud83d é"', "string"), ("a", "big"): ("1e400", "number"),
                   ("a", "list"): ('[12345678901234567890123,"é",{"k":null}]', "array"),
                   ("c", "big"): ('"x"', "string")}
    schema = {r.path: tuple(r)[1:] for r in infer_commander_data_schema(rows).collect()}
    assert schema == {"half": (["string"], 1, 1), "big": (["number", "string"], 2, 1),
                      "list": (["array"], 1, 1)}


def test_approx_counts_within_bound(spark, data_dir):
    approx = {r.commander_oracle_id: r.approx_cards
              for r in marts.approx_recommended_cards(spark, data_dir).collect()}
    exact = {r.commander_oracle_id: r.n for r in
             marts.commander_card_recs(spark, data_dir).groupBy("commander_oracle_id")
             .agg(F.count_distinct("card_name").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(2, 0.05 * n)


def test_unnest_reads_numbers_written_as_text(spark):
    # made-up replies with numbers quoted, written as floats, null and missing
    body = ('{"Top Cards": [{"name": "A", "num_decks": "12", "potential_decks": 30.0, '
            '"synergy": "0.25"}, {"name": "B", "num_decks": null, "synergy": 0.5}], '
            '"Game Changers": []}')
    outcomes = spark.createDataFrame(
        [("Aster", "get_top_cards", 1, True, body, [])],
        "card_name string, method string, attempts_used int, succeeded boolean, "
        "body string, failed_statuses array<int>")
    got = sorted((r.name, r.num_decks, r.potential_decks, r.synergy, r.list_idx)
                 for r in enr.unnest_children(outcomes).collect())
    assert got == [("A", 12, 30, 0.25, 0), ("B", None, None, 0.5, 1)]


def test_unnest_fails_on_non_object_reply(spark):
    outcomes = spark.createDataFrame(
        [("Aster", "get_top_cards", 1, True, "[1, 2]", [])],
        "card_name string, method string, attempts_used int, succeeded boolean, "
        "body string, failed_statuses array<int>")
    with pytest.raises(Exception):
        enr.unnest_children(outcomes).collect()


def test_reply_texts_are_not_moved_for_names_alone(spark):
    outcomes = enr.enrich_with_retry(spark.createDataFrame(CALLS, CALLS_DDL)).localCheckpoint()
    names = enr.with_replies(spark.createDataFrame([("Aster",)], "name string"), outcomes).select("name")
    plan = names._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "body" in line]
