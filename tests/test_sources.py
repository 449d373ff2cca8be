"""Landed JSON files and manifests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from deckmart.sources import bulk_json, manifests
from tests.builders import MANIFEST_DDL


def card(i, **kw):
    d = {"id": f"id-{i}", "oracle_id": f"o-{i}", "name": f"Card {i} Jötun",
         "released_at": "2024-03-05", "cmc": 2.0, "legalities": {"commander": "legal"},
         "games": ["paper"], "card_details": {"commander": i % 2 == 0}, "edhrec_rank": i}
    d.update(kw)
    return d


def test_scan_arrays_and_lines(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "l").mkdir()
    # made-up card objects, one array file and one JSON-Lines file with a blank line
    (tmp_path / "a" / "bulk.json").write_text(json.dumps([card(1), card(2)], indent=2))
    (tmp_path / "l" / "drop.jsonl").write_text(
        json.dumps(card(3)) + "\n\n" + json.dumps({"id": "id-4"}) + "\n")
    df = bulk_json.land_bulk_json(spark, str(tmp_path / "out"), [str(tmp_path / "a")],
                                  [str(tmp_path / "l")])
    got = {r.id: r for r in df.collect()}
    assert sorted(got) == ["id-1", "id-2", "id-3", "id-4"]
    assert got["id-1"].released_at == dt.date(2024, 3, 5)
    assert got["id-1"].name == "Card 1 Jötun"
    assert got["id-4"].name is None and got["id-2"].card_details.commander is True


@pytest.mark.parametrize("wrong", [
    {"cmc": "two"}, {"name": 5}, {"artist": True}, {"rarity": {"a": "b"}}, {"games": ["paper", 1]},
    {"legalities": {"commander": False}}, {"released_at": "soon"}])
def test_scan_fails_on_wrong_type(spark, tmp_path, wrong):
    (tmp_path / "l").mkdir()
    (tmp_path / "l" / "drop.jsonl").write_text(json.dumps(card(1, **wrong)) + "\n")
    with pytest.raises(Exception):
        bulk_json.scan_bulk_json(spark, line_paths=[str(tmp_path / "l")]).collect()


def entry(name, uri):
    return {"object": "bulk_data", "id": None, "type": None, "updated_at": None, "uri": None,
            "name": name, "description": None, "size": 1, "download_uri": uri,
            "content_type": None, "content_encoding": None}


def test_manifest_lookup(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [
        (1, t, "list", False, [entry("All Cards", "a"), entry("Oracle Cards", "o1"),
                               entry("Oracle Cards", "o2")]),
        (2, t + dt.timedelta(days=1), "list", None, [entry("oracle cards", "x")]),
        (3, t - dt.timedelta(days=1), "list", None, None),
    ]
    df = spark.createDataFrame(rows, MANIFEST_DDL)
    got = {r.manifest_id: (r.found, r.download_uri)
           for r in manifests.resolve_bulk_uri(df).collect()}
    assert got == {1: (True, "o1"), 2: (False, None), 3: (False, None)}
    with pytest.raises(Exception, match="not found"):
        manifests.latest_bulk_uri(df).collect()
    ok = manifests.latest_bulk_uri(df.where("manifest_id <> 2")).collect()
    assert [(r.manifest_id, r.download_uri) for r in ok] == [(1, "o1")]
    entries = manifests.manifest_entries(df).collect()
    assert len(entries) == 4 and [e.position for e in entries if e.manifest_id == 1] == [0, 1, 2]
