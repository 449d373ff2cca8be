"""Schema-driven flattening and the generic key check."""

from __future__ import annotations

import pytest

from deckmart.operators.catalog import catalog_key_check, primary_key_check
from deckmart.operators.nested import flatten_struct_columns
from deckmart.plans.catalog import catalog


def test_flatten_struct_columns(spark):
    df = spark.createDataFrame(
        [(1, {"a": 2, "b": {"c": "x"}}, None)],
        "id int, s struct<a:int, b:struct<c:string>>, t struct<u:boolean>")
    flat = flatten_struct_columns(df)
    assert flat.columns == ["id", "s__a", "s__b__c", "t__u"]
    assert tuple(flat.first()) == (1, 2, "x", None)


def test_flatten_rejects_colliding_names(spark):
    df = spark.createDataFrame([(1, {"b": 2})], "a__b int, a struct<b:int>")
    with pytest.raises(ValueError):
        flatten_struct_columns(df)


def test_primary_key_check_matches_catalog_check(spark, data_dir):
    cat = catalog(spark, data_dir)
    a = sorted(map(tuple, primary_key_check(cat, ["oracle_id"]).collect()), key=repr)
    b = sorted(map(tuple, catalog_key_check(cat).collect()), key=repr)
    assert a == b
