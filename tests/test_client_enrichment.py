"""Live-client enrichment with a fake client whose calls are counted in files."""

from __future__ import annotations

import datetime as dt
import json
import os
import urllib.error
import uuid

import pytest

from deckmart.operators.catalog import catalog, is_commander
from deckmart.operators.client_enrichment import (
    ReplayedCalls,
    RetryExhausted,
    call_with_retry,
    enrich_with_client,
)
from deckmart.plans import enrichment
from deckmart.plans.client_resume import EnrichmentStopped, enrich_with_journal
from deckmart.schemas import API_METHODS, BULK_CARD
from deckmart.sinks.destinations import publish_namespace
from deckmart.sinks.table_store import TableStore
from tests.builders import CALLS_DDL, bulk_card


def http_error():
    return urllib.error.HTTPError("http://api.example/x", 503, "unavailable", {}, None)


class Flaky:
    """Fails with an HTTP error ``failures`` times, then returns a payload."""

    def __init__(self, failures, error=http_error):
        self.failures, self.calls, self.error = failures, 0, error

    def get_top_cards(self, name):
        self.calls += 1
        if self.calls <= self.failures:
            raise self.error()
        return {"top_cards": []}


@pytest.mark.parametrize("failures,calls", [(0, 1), (1, 2)])
def test_retry_recovers(failures, calls):
    client = Flaky(failures)
    assert call_with_retry(client, "get_top_cards", "Aster", sleep=lambda s: None) == \
        {"top_cards": []}
    assert client.calls == calls


def test_retry_exhausts_after_three():
    waits = []
    client = Flaky(10)
    with pytest.raises(RetryExhausted):
        call_with_retry(client, "get_top_cards", "Aster", sleep=waits.append)
    assert client.calls == 3 and waits == [1.0, 2.0]


def test_other_errors_are_not_retried():
    client = Flaky(10, error=lambda: KeyError("no"))
    with pytest.raises(KeyError):
        call_with_retry(client, "get_top_cards", "Aster", sleep=lambda s: None)
    assert client.calls == 1


class CountingClient:
    """Made-up replies; each call leaves one file so calls from workers can be counted."""

    def __init__(self, folder):
        self.folder = folder

    def __getattr__(self, method):
        def call(name):
            open(os.path.join(self.folder, f"{method}-{uuid.uuid4().hex}"), "w").close()
            return {"method": method, "name": name, "synergy": None}
        return call


def test_two_destinations_cost_one_pass(spark, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()
    folder = str(calls)
    cards = [bulk_card("c1", "Aster", commander=True), bulk_card("c2", "Briar", commander=True),
             bulk_card("k1", "Ring", commander=False),
             bulk_card("k2", "Bolt", commander=None)]
    cat = catalog(spark.createDataFrame(cards, BULK_CARD))
    enriched = enrich_with_client(cat.where(is_commander()), lambda: CountingClient(folder), partitions=2)
    roots = {"local": str(tmp_path / "l"), "cloud": str(tmp_path / "c")}
    written = publish_namespace(spark, roots, ["local", "cloud"], {"commanders": enriched})
    assert [v.rows for v in written["local"]] == [2] and [v.rows for v in written["cloud"]] == [2]
    assert len(os.listdir(folder)) == 2 * len(API_METHODS)
    row = spark.read.parquet(written["cloud"][0].path).where("name = 'Aster'").first()
    assert '"method": "get_top_lands"' in row.top_lands


class ListClient:
    """Made-up list replies for every method; each call leaves a file to be counted."""

    def __init__(self, folder):
        self.folder = folder

    def __getattr__(self, method):
        def call(name):
            open(os.path.join(self.folder, f"{method}-{uuid.uuid4().hex}"), "w").close()
            if method == "get_commander_data":
                return {"header": name}
            return {"Top Cards": [{"name": f"{name} pick", "sanitized": "pick",
                                   "num_decks": "3", "potential_decks": 4, "synergy": None}]}
        return call


def test_enrichment_load_through_a_client(spark, tmp_path):
    from deckmart.plans import loads
    calls = tmp_path / "calls"
    calls.mkdir()
    src = tmp_path / "src"
    cards = [bulk_card("c1", "Aster", commander=True), bulk_card("c2", "Briar", commander=True),
             bulk_card("k1", "Ring")]
    spark.createDataFrame(cards, BULK_CARD).write.parquet(f"{src}/bulk_cards.parquet")
    folder = str(calls)
    roots = {"local": str(tmp_path / "l"), "cloud": str(tmp_path / "c")}
    out = loads.publish_commanders(spark, str(src), "both", roots=roots,
                                   client_factory=lambda: ListClient(folder), partitions=2)
    assert [(r.destination, r.rows) for r in out.collect()] == [("local", 2), ("cloud", 2)]
    assert len(os.listdir(folder)) == 2 * len(API_METHODS)
    store = TableStore(spark, roots["cloud"])
    assert store.list_tables() == ["commanders"] + sorted(
        f"commanders__{m[4:]}__top_cards" for m in API_METHODS if m != "get_commander_data")
    kids = store.read("commanders__top_cards__top_cards").collect()
    assert sorted((k.card_name, k.num_decks, k.potential_decks) for k in kids) == \
        [("Aster", 3, 4), ("Briar", 3, 4)]


@pytest.mark.parametrize("destination", ["local", "cloud"])
def test_single_destination_writes_only_there(spark, tmp_path, destination):
    from deckmart.plans import loads
    calls = tmp_path / "calls"
    calls.mkdir()
    src = tmp_path / "src"
    spark.createDataFrame([bulk_card("c1", "Aster", commander=True)], BULK_CARD) \
        .write.parquet(f"{src}/bulk_cards.parquet")
    roots = {"local": str(tmp_path / "l"), "cloud": str(tmp_path / "c")}
    folder = str(calls)
    out = loads.publish_commanders(spark, str(src), destination, roots=roots,
                                   client_factory=lambda: ListClient(folder))
    assert [(r.destination, r.rows) for r in out.collect()] == [(destination, 1)]
    other = "cloud" if destination == "local" else "local"
    assert os.path.isdir(roots[destination]) and not os.path.exists(roots[other])
    assert len(os.listdir(folder)) == len(API_METHODS)


# -- replayed calls and restarts --------------------------------------------

def logged(call_id, name, method, attempt, status, body=None, minute=0):
    """One made-up row of the call log."""
    at = dt.datetime(2026, 1, 1, 0, minute)
    return call_id, name, method, attempt, at, at, status, None, body, 5


def write_source(spark, folder, names=("Aster", "Briar", "Aster"), missing=None, failures=None):
    """Catalog commanders, two of one name, and a log that answers every method on some try."""
    cards = [bulk_card(f"c{k}", name, commander=True, rank=None if k else 7, artist="A. Painter")
             for k, name in enumerate(names)]
    cards.append(bulk_card("k1", "Ring"))
    calls, call_id = [], 0
    for name in sorted(set(names)):
        for m, method in enumerate(API_METHODS):
            if (name, method) == missing:
                continue
            tries = (failures or {}).get((name, method), m % 3)
            for attempt in range(1, tries + 2):
                body = json.dumps({"of": name, "by": method, "n": 1.50}) if attempt > tries else None
                calls.append(logged(call_id := call_id + 1, name, method, attempt, 200 if body else 503, body))
    calls += [*calls[:5], logged(9_001, "Aster", API_METHODS[0], 1, 200, '{"later": 1}', minute=9)]
    spark.createDataFrame(cards, BULK_CARD).write.parquet(f"{folder}/bulk_cards.parquet")
    spark.createDataFrame(calls, CALLS_DDL).write.parquet(f"{folder}/api_calls.parquet")
    return str(folder)


def test_replayed_enrichment_keeps_all_card_fields(spark, tmp_path):
    source = write_source(spark, tmp_path)
    rows = enrichment.enrich_with_client(spark, source).collect()
    assert sorted((r.scryfall_id, r.name, r.calls) for r in rows) == [
        ("id-c0", "Aster", 25), ("id-c1", "Briar", 25), ("id-c2", "Aster", 25)]
    for r in rows:
        assert (r.artist, r.card_details.commander, r.edhrec_rank) == ("A. Painter", True, 7 if r.scryfall_id == "id-c0" else None)
        assert json.loads(r.top_lands) == {"of": r.name, "by": "get_top_lands", "n": 1.5}
        assert json.loads(r.commander_data)["by"] == "get_commander_data"


def test_replay_equals_the_replies_chosen_from_the_log(spark, sf001):
    replayed = enrichment.enrich_with_client(spark, sf001)
    chosen = enrichment.enrich_rows(spark, sf001)
    assert sorted(map(repr, replayed.select(*chosen.columns).collect())) == sorted(map(repr, chosen.collect()))


@pytest.mark.parametrize("trouble,message", [
    ({"failures": {("Briar", "get_top_cards"): 3}}, "failed after 3 attempts"),
    ({"missing": ("Briar", "get_top_cards")}, "was logged")])
def test_a_third_http_error_or_any_other_error_fails_the_job(spark, tmp_path, trouble, message):
    source = write_source(spark, tmp_path, **trouble)
    with pytest.raises(Exception, match=message):
        enrichment.enrich_with_client(spark, source)


class StoppingClient(ReplayedCalls):
    """Breaks off, with a made-up error, at one method of one commander name."""

    stops_at = ("Briar", "get_top_cards")

    def __getattr__(self, method):
        answer = super().__getattr__(method)

        def call(name):
            if (name, method) == self.stops_at:
                raise RuntimeError("made-up stop")
            return answer(name)
        return call


def test_restart_repeats_no_call_of_complete_commanders(spark, tmp_path):
    source = write_source(spark, tmp_path / "source", ("Aster", "Briar", "Cinder", "Dusk", "Aster"))
    inputs = enrichment.full_commanders(spark, source), enrichment.replayable_calls(spark, source)
    root, state = str(tmp_path / "out"), str(tmp_path / "state")

    def run(client, waves):
        return enrich_with_journal(*inputs, client, state, root, asking=enrichment.REPLAY, waves=waves)

    for stops_at, waves in ((("Aster", API_METHODS[0]), 1), (("Aster", "get_top_lands"), 3)):
        client = type("Stopping", (StoppingClient,), {"stops_at": stops_at})
        with pytest.raises(EnrichmentStopped, match="made-up stop"):
            run(client, waves)
        assert TableStore(spark, root).list_tables() == []
    journal = run(ReplayedCalls, 2)
    assert journal.repeated_calls().count() == 0 and journal.complete().count() == 5
    records = journal.rows().count()
    published = sorted(map(repr, TableStore(spark, root).read("commanders").collect()))
    want = enrichment.enrich_with_client(spark, source)
    assert published == sorted(map(repr, want.collect()))
    assert run(ReplayedCalls, 4).rows().count() == records
    assert sorted(map(repr, TableStore(spark, root).read("commanders").collect())) == published


def test_other_inputs_use_no_recorded_reply(spark, tmp_path):
    sources = [write_source(spark, tmp_path / n, names) for n, names in
               (("a", ("Aster", "Briar")), ("b", ("Aster", "Cinder")))]
    paths = set()
    for source in sources + sources[:1]:
        inputs = enrichment.full_commanders(spark, source), enrichment.replayable_calls(spark, source)
        journal = enrich_with_journal(*inputs, ReplayedCalls, str(tmp_path / "state"), str(tmp_path / "out"),
                                      asking=enrichment.REPLAY, waves=1)
        assert journal.rows().count() == 2
        paths.add(journal.path)
    assert len(paths) == 2
