"""Declared data tests: each one fails on data made bad for it, and no other test is stopped."""

from __future__ import annotations

import pytest

from deckmart.operators.data_tests import recommendation_tests

GOOD = {
    "cat": ("oracle_id string", [("a",), ("b",), ("c",)]),
    "commanders": ("oracle_id string, _dlt_id string", [("a", "r1"), ("b", "r2")]),
    "entries": ("_dlt_parent_id string", [("r1",), ("r1",), ("r2",)]),
    "card_mart": ("commander_oracle_id string, card_name string, inclusion_rate double",
                  [("a", "x", 0.0), ("a", None, 1.0), ("b", "x", None), (None, "x", 0.5)]),
    "commander_mart": ("oracle_id string", [("a",), ("b",)]),
}
BAD = [
    ("catalog_key_not_null", "cat", [(None,), (None,)], 2),
    ("catalog_key_unique", "cat", [("a",), ("a",), ("b",)], 2),
    ("commanders_key_unique", "commanders", [("a", "r3")], 1),
    ("list_parent_exists", "entries", [("zz",), ("zz",), (None,)], 3),
    ("card_mart_key_unique", "card_mart", [("a", None, 0.5), (None, "x", None)], 2),
    ("inclusion_rate_range", "card_mart", [("c", "x", -0.1), ("c", "y", 1.5)], 2),
    ("commander_mart_key_unique", "commander_mart", [("b",)], 1),
]


def outcome(spark, **more):
    tables = {n: spark.createDataFrame(rows + more.get(n, []), ddl) for n, (ddl, rows) in GOOD.items()}
    return {r.test: (r.failures, r.passed) for r in recommendation_tests(**tables).collect()}


def test_good_tables_pass_all_tests(spark):
    assert outcome(spark) == {name: (0, True) for name, *_ in BAD}


@pytest.mark.parametrize("name,table,rows,failures", BAD)
def test_each_test_finds_its_own_failures(spark, name, table, rows, failures):
    got = outcome(spark, **{table: rows})
    assert got.pop(name) == (failures, False)
    assert set(got.values()) == {(0, True)}


def test_empty_tables_pass(spark):
    tables = {n: spark.createDataFrame([], ddl) for n, (ddl, _) in GOOD.items()}
    assert {(r.failures, r.passed) for r in recommendation_tests(**tables).collect()} == {(0, True)}
