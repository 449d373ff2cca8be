"""Vector clusters, benchmark passages and item search against brute force on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from deckmart.llm import decontamination, item_search, vector_clusters, word_index

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, item_id string, n_words int, row string, rank int"


def found_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def documents(spark, texts):
    """Documents with extra columns whose names clash with those of the operators."""
    return spark.createDataFrame([(k, t, "x", 1, "y", 2) for k, t in enumerate(texts)], DOCS)


def benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def made_up_texts(seed=4):
    """Items, and documents that hold some of their passages; odd rows included."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdé", k=3)) for _ in range(60)]
    items = [" ".join(rng.choices(vocabulary, k=n)) for n in (3, 9, 10, 11, 25, 40, 40)]
    items += [None, "", "...", items[4], "ab ab ab ab ab ab ab ab ab ab ab ab", "Zwei  ÄPFEL"]
    texts = [None, "", " -- ", "ab " * 3000, "漢字" * 2000, items[2], items[2].upper(), items[0]]
    for _ in range(60):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 30)))]
        source = found_words(rng.choice(items))
        a = rng.randrange(len(source) + 1)
        parts += [", ".join(source[a:a + rng.randint(5, 20)]), rng.choice(vocabulary)]
        texts.append("\n".join(parts))
    return items, texts + texts[20:30] + ["zwei äpfel", "zwei ÄPFEL", "word " * 40_000 + items[3]]


# -- word index -------------------------------------------------------------

@pytest.mark.parametrize("letters,size", [(1, 300), (2, 500), (40, 2000), (3, 1), (5, 64)])
def test_index_finds_all_places(letters, size):
    rng = np.random.default_rng(letters)
    text = rng.integers(1, letters + 1, size)
    text[size // 2:size // 2 + size // 4] = text[:size // 4]
    index = word_index.WordIndex(text, letters)
    phrases = [text[a:a + n] for a in range(0, size, 7) for n in (1, 2, 6) if a + n <= size]
    phrases += [rng.integers(1, letters + 1, 3) for _ in range(20)]
    rows = np.array([np.append(np.zeros(6 - len(p), int), p) for p in phrases])
    which, place = index.find(rows)
    got = sorted(zip(which.tolist(), place.tolist()))
    assert got == sorted((k, a) for k, p in enumerate(phrases) for a in range(size - len(p) + 1)
                         if (text[a:a + len(p)] == p).all())


def test_suffixes_are_ordered():
    text = np.append(np.random.default_rng(0).integers(1, 3, 400), 0)
    text[200:390] = text[:190]
    want = sorted(range(len(text)), key=lambda a: text[a:].tolist())
    assert word_index.suffix_order(text).tolist() == want


# -- benchmark passages -----------------------------------------------------

def hit_words(texts, items, window=10):
    """Per text: the words inside a window of an item, and the items found."""
    windows = {}
    for name, text in enumerate(items):
        found = found_words(text)
        for a in range(max(1, len(found) - window + 1) if found else 0):
            windows.setdefault(tuple(found[a:a + window]), set()).add(str(name))
    for text in texts:
        found, hit, names = found_words(text), set(), set()
        for n in {len(w) for w in windows}:
            for a in range(len(found) - n + 1):
                if tuple(found[a:a + n]) in windows:
                    hit.update(range(a, a + n))
                    names |= windows[tuple(found[a:a + n])]
        yield len(found), hit, names


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_passages_against_brute_force(spark, block_bytes):
    items, texts = made_up_texts()
    got = decontamination.benchmark_matches(documents(spark, texts), benchmark(spark, items),
                                            block_bytes=block_bytes).select("row.doc_id", "*").collect()
    assert len(got) == len(texts)
    want = dict(enumerate(hit_words(texts, items)))
    for row in got:
        count, hit, names = want[row["doc_id"]]
        assert (row["n_words"], sorted(row["hit_words"]), set(row["items"])) == (count, sorted(hit), names)
        inside = [w for s in row["spans"] for w in found_words(texts[row["doc_id"]][s["start"]:s["end"]])]
        assert len(inside) == len(hit)


def test_report_and_removal(spark):
    items, texts = made_up_texts()
    docs = documents(spark, texts)
    report = {r["doc_id"]: r for r in decontamination.contamination_report(docs, benchmark(spark, items)).collect()}
    for k, (_, hit, names) in enumerate(hit_words(texts, items)):
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        r = report[k]
        assert (r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) == (
            len(hit), len(names), digest, bool(hit))
    cleaned = decontamination.remove_passages(docs, benchmark(spark, items))
    assert cleaned.columns == docs.columns
    for row in cleaned.collect():
        before = texts[row["doc_id"]]
        want = before
        for span in reversed(report[row["doc_id"]]["spans"]):
            want = want[:span["start"]] + want[span["end"]:]
        assert row["text"] == want


def test_passages_of_empty_tables(spark):
    docs, items = documents(spark, ["a b c"]), benchmark(spark, ["a b"])
    assert decontamination.contamination_report(docs.limit(0), items).count() == 0
    assert decontamination.contamination_report(docs, items.limit(0)).first()["n_hit"] == 0


# -- item search ------------------------------------------------------------

def ranked(texts, items, k):
    docs = {i: Counter(found_words(t)) for i, t in enumerate(texts)}
    count, total = sum(map(bool, docs.values())), sum(sum(c.values()) for c in docs.values())
    spread = Counter(t for c in docs.values() for t in c)
    for name, text in enumerate(items):
        scores = {}
        for i, terms in docs.items():
            norm = 10 + 90 * sum(terms.values()) * count // total
            scores[i] = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * spread[t] + 1)))
                            * (10 ** 9 * terms[t] // (1000 * terms[t] + 8 * norm))
                            for t in set(found_words(text)) if t in terms)
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        yield from ((name, place, i, -s) for place, (s, i) in enumerate(best, 1))


@pytest.mark.parametrize("k,index_rows,range_rows,block_bytes", [(10, 65_536, 64, 1 << 20), (3, 16, 2, 300)])
def test_search_against_full_scoring(spark, monkeypatch, k, index_rows, range_rows, block_bytes):
    items, texts = made_up_texts()
    docs, asked = documents(spark, texts), benchmark(spark, items)
    got = item_search.rank_documents(docs.coalesce(2), asked, k, block_bytes).collect()
    assert sorted(map(tuple, got)) == sorted(ranked(texts, items, k))


def test_index_skips_ranges_without_losing_any_document():
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 30, 2000)
    terms = np.concatenate([np.sort(rng.choice(40, n, replace=False) ** 2) for n in sizes])
    counts, norms = rng.integers(1, 9, len(terms)), rng.integers(10, 400, 2000)
    vocabulary = np.arange(40) ** 2
    index = item_search.TermIndex(np.arange(2000)[::-1], norms, sizes, terms, counts, vocabulary)
    doc = np.repeat(np.arange(2000), sizes)
    gain = 10 ** 9 * counts // (1000 * counts + 8 * norms[doc])
    for _ in range(20):
        asked, weights = np.sort(rng.choice(40, 6, replace=False)), rng.integers(0, 4000, 6)
        best = item_search.Best(7)
        index.search(asked, weights, best)
        total = np.bincount(doc, gain * np.isin(terms, asked ** 2) * np.append(weights, 0)[
            np.minimum(np.searchsorted(asked ** 2, terms), 6)], minlength=2000).astype(int)
        want = sorted((-s, 1999 - d) for d, s in enumerate(total) if s > 0)[:7]
        assert list(zip(-best.scores, best.ids)) == want


def test_search_of_empty_tables(spark):
    docs, items = documents(spark, ["a b c", None]), benchmark(spark, ["a b"])
    assert item_search.rank_documents(docs.limit(0), items).count() == 0
    assert item_search.rank_documents(docs, items.limit(0)).count() == 0


# -- vector clusters --------------------------------------------------------

def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster string, point int")


def made_up_vectors():
    """Vectors in loose groups, a third of them equal; odd rows included."""
    rng = np.random.default_rng(8)
    centres = rng.normal(0, 1, (12, 64))
    rows = [(k, (centres[k % 12] + rng.normal(0, 0.4, 64)).tolist(), "x", 1) for k in range(300)]
    rows += [(1000 + k, [0.5] * 64, "x", 1) for k in range(150)]
    bad = [None, [], [1.0] * 63, [None] + [1.0] * 63, [math.nan] + [1.0] * 63, [math.inf] + [1.0] * 63]
    return rows, [(2000 + k, v, "x", 1) for k, v in enumerate(bad)]


@pytest.mark.parametrize("scale", [1.0, 30_000.0])
def test_clusters_against_full_reassignment(spark, scale):
    good, bad = made_up_vectors()
    good = [(k, [float(np.float32(x * scale)) for x in v], *more) for k, v, *more in good]
    rows = vector_clusters.cluster_report(vectors(spark, good + bad), count=20).collect()
    points = np.floor(np.array([v for _, v, *_ in good]) * 256).astype(np.int64)
    order = sorted(range(len(good)), key=lambda k: hashlib.sha256(f"2:{good[k][0]}".encode()).hexdigest())
    centres = points[order[:20]]
    for turn in range(6):
        far = np.stack([((points - c) ** 2).sum(1) for c in centres], 1)
        nearest = far.argmin(1)
        if turn < 5:
            centres = np.stack([points[nearest == c].sum(0) // (nearest == c).sum() if (nearest == c).any()
                                else centres[c] for c in range(20)])
    assert {(r["vec_id"], r["cluster"], r["distance"]) for r in rows} == {
        (row[0], int(c), int(d)) for row, c, d in zip(good, nearest, far.min(1))}
    assert len(rows) == len(good) and {r["inertia"] for r in rows} == {int(far.min(1).sum())}
    for r in rows:
        assert r["cluster_inertia"] == far.min(1)[nearest == r["cluster"]].sum()
        assert r["centroid_sha256"] == hashlib.sha256(
            ",".join(map(str, centres[r["cluster"]])).encode()).hexdigest()


def test_few_repeated_or_no_vectors(spark):
    assert vector_clusters.cluster_report(vectors(spark, [])).count() == 0
    twice = vectors(spark, [(1, [0.1] * 64, "x", 1)] * 2 + [(None, [0.2] * 64, "x", 1)])
    rows = vector_clusters.cluster_report(twice).collect()
    assert sorted(r["distance"] for r in rows) == [0, 0, 0]


def test_settled_vectors_are_not_read_again(spark, monkeypatch):
    """Far apart groups: after the first look, no gap ever expires."""
    rows = [(k, [float(k % 4 * 100)] * 63 + [k / 1000], "x", 1) for k in range(200)]
    points = vector_clusters.integer_vectors(vectors(spark, rows))
    centres = np.array([[100 * 256 * c] * 64 for c in range(4)], np.int64)
    looked = []
    measured = vector_clusters._measured

    def counted(expired, *more):
        looked.append(expired.count())
        return measured(expired, *more)

    monkeypatch.setattr(vector_clusters, "_measured", counted)
    assigned, _ = vector_clusters.cluster(points, centres)
    assert looked == [200, 0, 0, 0, 0, 0]
    assert assigned.filter(F.col("cluster") != F.col("vec_id") % 4).count() == 0
