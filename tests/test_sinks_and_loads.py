"""Versioned tables, destinations and the load jobs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from deckmart.plans import catalog, enrichment, loads, marts, resume
from deckmart.schemas import API_METHODS, BULK_CARD
from deckmart.sinks.table_store import TableStore
from tests.builders import CALLS_DDL, bulk_card


def rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_replace_switches_whole_content(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "ns"))
    store.replace({"t": spark.range(10).withColumn("extra", F.lit("old"))})
    store.replace({"t": spark.range(3)})
    got = store.read("t")
    assert got.columns == ["id"] and sorted(r.id for r in got.collect()) == [0, 1, 2]
    store.replace({"t": spark.range(3)})
    assert store.read("t").count() == 3


def test_clustered_files_hold_separate_key_ranges(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "ns"))
    mixed = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("k")).repartition(5)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")  # small files would be merged into one
    try:
        store.replace({"t": mixed}, cluster_by={"t": ["k"]})
    finally:
        spark.conf.set(merging, before)
    spans = sorted((r.low, r.high) for r in store.read("t").groupBy(F.input_file_name()).agg(
        F.min("k").alias("low"), F.max("k").alias("high")).collect())
    assert len(spans) > 1 and all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_load_counts_agree_with_the_tables(spark, sf001):
    got = loads.load_counts(spark, sf001).first()
    assert tuple(got) == (spark.read.parquet(f"{sf001}/bulk_cards.parquet").count(),
                          catalog.catalog(spark, sf001).count(),
                          enrichment.enrich_rows(spark, sf001).count())


def test_colliding_headers_stop_a_load_and_keep_old_tables(spark, tmp_path):
    from deckmart.sinks.destinations import publish_namespace
    roots = {"local": str(tmp_path / "l")}

    def publish(headers):
        kids = spark.createDataFrame([("t", h) for h in headers], "child_table string, section_header string")
        publish_namespace(spark, roots, ["local"], {"commanders": spark.range(len(headers))},
                          children=kids, check_children=loads.fail_on_header_collisions)

    publish(["New Cards"])
    with pytest.raises(ValueError, match="collide"):
        publish(["New Cards", "new cards"])
    assert TableStore(spark, roots["local"]).read("commanders").count() == 1


def test_failed_replace_keeps_previous_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "ns"))
    store.replace({"t": spark.range(5)})
    broken = spark.range(5).select(
        F.when(F.col("id") < 100, F.raise_error(F.lit("boom"))).otherwise(F.col("id"))
        .alias("id"))
    with pytest.raises(Exception):
        store.replace({"t": broken})
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2, 3, 4]


def test_snapshot_commit_lists_only_its_tables(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "ns"))
    store.replace({"a": spark.range(1), "b": spark.range(2)}, snapshot=True)
    store.replace({"a": spark.range(1)}, snapshot=True)
    assert store.list_tables() == ["a"]
    store.replace({"c": spark.range(1)})
    assert store.list_tables() == ["a", "c"]


def test_unknown_destination_rejected_before_work(spark, sf0001, tmp_path):
    roots = {"local": str(tmp_path / "l"), "cloud": str(tmp_path / "c")}
    with pytest.raises(ValueError):
        loads.publish_commanders(spark, sf0001, "nowhere", roots=roots)
    assert not os.path.exists(roots["local"]) and not os.path.exists(roots["cloud"])


def test_publish_both_writes_local_then_cloud_identically(spark, sf0001, tmp_path):
    roots = {"local": str(tmp_path / "l"), "cloud": str(tmp_path / "c")}
    out = loads.publish_commanders(spark, sf0001, "both", roots=roots).collect()
    n = enrichment.enrich_rows(spark, sf0001).count()
    assert [(r.destination, r.rows) for r in out] == [("local", n), ("cloud", n)]
    local, cloud = TableStore(spark, roots["local"]), TableStore(spark, roots["cloud"])
    assert local.list_tables() == cloud.list_tables()
    for name in local.list_tables():
        assert rows(local.read(name)) == rows(cloud.read(name))


def test_load_enriched_tables_link_and_count(spark, sf001, tmp_path):
    roots = {"local": str(tmp_path / "l"), "cloud": str(tmp_path / "c")}
    out = {r.table_name: r.rows for r in
           loads.load_enriched(spark, sf001, roots=roots, destination="local").collect()}
    assert out["commanders"] == enrichment.enrich_rows(spark, sf001).count()
    names = enrichment.enrich_rows(spark, sf001).select(F.col("name").alias("card_name"))
    owned = enrichment.unnest_children(spark, sf001).join(names, "card_name")
    assert sum(v for k, v in out.items() if k != "commanders") == owned.count()
    store = TableStore(spark, roots["local"])
    loaded = store.read("commanders")
    cards = catalog.catalog(spark, sf001).where("card_details.commander")
    assert rows(loaded.select("scryfall_id", "name", "mana_cost", "type_line", "oracle_text")) == \
        rows(cards.select("scryfall_id", "name", "mana_cost", "type_line", "oracle_text"))
    root_ids = {r._row_id for r in loaded.collect()}
    for name in store.list_tables():
        if name == "commanders":
            continue
        parents = {r._parent_id for r in store.read(name).select("_parent_id").collect()}
        assert parents <= root_ids


def test_commanders_of_one_name_own_their_replies(spark, tmp_path):
    """Two commanders share a name; one logged name has no card.  All rows are made up."""
    source = str(tmp_path / "source")
    cards = [bulk_card("c1", "Aster", commander=True, card_id="p1"),
             bulk_card("c2", "Aster", commander=True, card_id="p2")]
    at, reply = dt.datetime(2026, 1, 1), '{"Top Cards": [{"name": "Ring", "synergy": 0.5}, {"name": "Bolt"}]}'
    calls = [(k, name, method, 1, at, at, 200, None, reply if method == "get_top_cards" else "{}", 1)
             for k, (name, method) in enumerate((n, m) for n in ("Aster", "Nobody") for m in API_METHODS)]
    spark.createDataFrame(cards, BULK_CARD).write.parquet(f"{source}/bulk_cards.parquet")
    spark.createDataFrame(calls, CALLS_DDL).write.parquet(f"{source}/api_calls.parquet")
    roots = {"local": str(tmp_path / "l")}
    out = loads.load_enriched(spark, source, roots=roots, destination="local").collect()
    assert [tuple(r) for r in out] == [("commanders", 2), ("commanders__top_cards__top_cards", 4)]
    store = TableStore(spark, roots["local"])
    roots_read = {r._row_id: r for r in store.read("commanders").collect()}
    assert {r.card_details.commander for r in roots_read.values()} == {True}
    kids = store.read("commanders__top_cards__top_cards").collect()
    assert len({k._row_id for k in kids}) == 4
    assert sorted((roots_read[k._parent_id].scryfall_id, k.name) for k in kids) == [
        ("p1", "Bolt"), ("p1", "Ring"), ("p2", "Bolt"), ("p2", "Ring")]
    mart = loads.card_mart_of_crawl(spark, source, str(tmp_path / "crawl")).collect()
    assert [(r.commander_oracle_id, r.card_name) for r in mart] == [
        ("c1", "Ring"), ("c1", "Bolt"), ("c2", "Ring"), ("c2", "Bolt")]


def test_resume_after_stop_equals_uninterrupted_run(spark, sf001, tmp_path):
    full = rows(loads.load_enriched(spark, sf001, roots={"local": str(tmp_path / "f")},
                                    destination="local"))
    state = str(tmp_path / "state")
    assert resume.resume_enrichment(spark, sf001, state_dir=state, batches=4,
                                    max_batches=1) is None
    assert resume.recorded_batches(spark, f"{state}/replies") != set()
    done = resume.resume_enrichment(spark, sf001, state_dir=state, batches=4,
                                    roots={"local": str(tmp_path / "r")})
    assert rows(done) == full
    again = resume.resume_enrichment(spark, sf001, state_dir=state, batches=4,
                                     roots={"local": str(tmp_path / "r2")})
    assert rows(again) == full


def test_load_catalog_is_idempotent_and_typed(spark, sf001, tmp_path):
    roots = {"local": str(tmp_path / "l"), "cloud": str(tmp_path / "c")}
    first = rows(loads.load_catalog(spark, sf001, roots=roots))
    second = rows(loads.load_catalog(spark, sf001, roots=roots))
    assert first == second
    assert TableStore(spark, roots["cloud"]).read("oracle_cards").count() == len(first)
    stored = TableStore(spark, roots["local"]).read("oracle_cards")
    assert {"_load_id", "_row_id"} <= set(stored.columns)


def test_load_catalog_fails_on_mistyped_column(spark, sf0001, tmp_path):
    bad = str(tmp_path / "bad")
    (spark.read.parquet(f"{sf0001}/bulk_cards.parquet")
     .withColumn("cmc", F.col("cmc").cast("string"))
     .write.parquet(f"{bad}/bulk_cards.parquet"))
    with pytest.raises(Exception):
        loads.load_catalog(spark, bad, roots={"local": str(tmp_path / "l"),
                                              "cloud": str(tmp_path / "c")}).collect()


def test_build_marts_writes_both(spark, sf001, tmp_path):
    root = str(tmp_path / "marts")
    out = {r.mart: r.rows for r in loads.build_marts(spark, sf001, root).collect()}
    assert out["card_recommendations"] == marts.card_recommendations(spark, sf001).count()
    assert out["commander_recommendations"] == \
        marts.commander_recommendations(spark, sf001).count()
    assert sorted(TableStore(spark, root).list_tables()) == sorted(out)
    assert spark.catalog.tableExists("int_commander_card_recommendations")


def test_list_child_tables_sorted(spark, sf001):
    names = [r.table_name for r in loads.list_child_tables(spark, sf001).collect()]
    assert names[0] == "commanders" and names == sorted(names)
    assert "commanders__top_artifacts__utility_artifacts" in names


def test_marts_from_loaded_namespaces_equal_refresh(spark, sf001, tmp_path):
    cat_roots = {"local": str(tmp_path / "cl"), "cloud": str(tmp_path / "cc")}
    enr_roots = {"local": str(tmp_path / "el"), "cloud": str(tmp_path / "ec")}
    loads.load_catalog(spark, sf001, roots=cat_roots)
    loads.load_enriched(spark, sf001, roots=enr_roots, destination="local")
    out = {r.mart: r.rows for r in loads.marts_from_namespaces(
        spark, cat_roots["local"], enr_roots["local"], str(tmp_path / "m")).collect()}
    card = TableStore(spark, str(tmp_path / "m")).read("card_recommendations")
    refreshed = loads.refresh_all(spark, sf001, str(tmp_path / "refresh"))
    assert out["card_recommendations"] == refreshed.count()
    assert rows(card) == rows(refreshed)


def test_listed_names_equal_published_namespace(spark, sf001, tmp_path):
    store = loads.stage_enrichment_namespace(spark, sf001, str(tmp_path / "ns"))
    listed = [r.table_name for r in loads.list_child_tables(spark, sf001).collect()]
    assert store.list_tables() == listed
    described = {r.table_name for r in loads.describe_tables(spark, sf001).collect()}
    assert described == set(listed)


def test_namespace_without_children(spark, tmp_path):
    from deckmart.sinks.destinations import publish_namespace
    roots = {"local": str(tmp_path / "l"), "cloud": str(tmp_path / "c")}
    kids = spark.range(3).where("id > 10").selectExpr("id", "'t' AS child_table")
    written = publish_namespace(spark, roots, ["local", "cloud"], {"commanders": spark.range(2)},
                                children=kids)
    assert [v.table_name for v in written["cloud"]] == ["commanders"]
    assert TableStore(spark, roots["cloud"]).list_tables() == ["commanders"]


def test_long_commit_log_resolves_newest_versions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "ns"))
    for i in range(12):
        store.replace({"t": spark.range(i + 1), f"x{i % 3}": spark.range(1)},
                      snapshot=(i == 6))
    assert store.list_tables() == ["t", "x0", "x1", "x2"]
    assert store.read("t").count() == 12
    assert store.current()["t"].rows == 12


def test_hex_row_ids_take_little_more_than_half_their_length(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "ns"))
    store.replace({"t": spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("row_id")).coalesce(1)})
    files = [f.removeprefix("file://").removeprefix("file:") for f in store.read("t").inputFiles()]
    assert sum(os.path.getsize(f) for f in files) < 20_000 * 32 * 0.65
