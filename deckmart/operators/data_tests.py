"""Declared tests of loaded tables, each table's tests counted in one aggregation.

A table is grouped once by its key.  The groups tell how often every key occurs and how many of
their rows break a row test, and one more sum over the groups gives the failures of all tests of
the table.  Groups are combined before the shuffle, so repeated keys and hot keys cost no more
than others.  A failing test is a number, not an error: the other tests are counted all the same.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def table_tests(table: DataFrame, key: Sequence[str], unique: str | None = None, null_keys: bool = True,
                broken: Mapping[str, Column] | None = None) -> DataFrame:
    """``(test, failures)`` of one table.

    ``unique`` names the test that counts keys on several rows; keys with a null are left out
    unless ``null_keys``.  ``broken`` maps further tests to the condition of a failing row; a null
    condition passes.
    """
    broken = dict(broken or {})
    rows = table.select(*key, *[F.coalesce(c, F.lit(False)).cast("bigint").alias(f"_{i}")
                                for i, c in enumerate(broken.values())])
    groups = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"),
                                    *[F.sum(f"_{i}").alias(f"_{i}") for i in range(len(broken))])
    totals = {name: F.sum(f"_{i}") for i, name in enumerate(broken)}
    if unique:
        repeated = F.col("_n") > 1
        if not null_keys:
            repeated = reduce(lambda a, c: a & F.col(c).isNotNull(), key, repeated)
        totals[unique] = F.count_if(repeated)
    counted = groups.agg(F.array(*[
        F.struct(F.lit(name).alias("test"), F.coalesce(total, F.lit(0)).cast("bigint").alias("failures"))
        for name, total in totals.items()]).alias("tests"))
    return counted.select(F.inline("tests"))


def missing_parents(name: str, rows: DataFrame, parent_id: str, parents: DataFrame, row_id: str) -> DataFrame:
    """``(test, failures)``: rows, repeats included, whose parent row does not exist."""
    links = rows.groupBy(parent_id).agg(F.count(F.lit(1)).alias("n"))
    known = parents.select(F.col(row_id).alias(parent_id)).distinct()
    return links.join(known, parent_id, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failures")) \
        .select(F.lit(name).alias("test"), "failures")


def results(*tests: DataFrame) -> DataFrame:
    """``(test, failures, passed)`` of all tests."""
    return reduce(DataFrame.unionByName, tests).select("test", "failures", (F.col("failures") == 0).alias("passed"))


def recommendation_tests(cat: DataFrame, commanders: DataFrame, entries: DataFrame, card_mart: DataFrame,
                         commander_mart: DataFrame) -> DataFrame:
    """The declared keys, links and ranges of the loaded tables and both marts.

    An inclusion rate may be null but never below 0 or above 1.
    """
    rate = F.col("inclusion_rate")
    return results(
        table_tests(cat, ["oracle_id"], "catalog_key_unique", null_keys=False,
                    broken={"catalog_key_not_null": F.col("oracle_id").isNull()}),
        table_tests(commanders, ["oracle_id"], "commanders_key_unique"),
        missing_parents("list_parent_exists", entries, "_dlt_parent_id", commanders, "_dlt_id"),
        table_tests(card_mart, ["commander_oracle_id", "card_name"], "card_mart_key_unique",
                    broken={"inclusion_rate_range": (rate < 0) | (rate > 1)}),
        table_tests(commander_mart, ["oracle_id"], "commander_mart_key_unique"))
