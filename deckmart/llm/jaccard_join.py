"""Exact similarity join of documents on word shingles, vertically partitioned.

Two documents are linked when the Jaccard similarity of their sets of five-word shingles
is at least 0.8.  The steps:

1. One scan gives every document the size and a 64-bit key of its shingle set.  Documents
   with equal sets form one class, so copies are never compared with each other.
2. A second scan sends every class's shingles, packed, to ranges of the shingle hash.
   Each range counts in how many classes a shingle occurs.  Only shingles of two or more
   classes go on: no others can add to an overlap.
3. The global order of shingles is by that count, then by hash.  Similar sets share a
   shingle among the first fifth of either set in this order.  Classes meet there, and a
   pair must pass bounds on size and position to become a candidate.
4. The order is cut into fragments.  Overlaps of the candidate pairs are counted in each
   fragment separately and summed per pair.

Groups of thousands of near copies would give a quadratic number of pairs.  Therefore the
first round compares each class only with the leading class of each of its shingles.  The
second round compares what still lies in different components, so no link between two
components is lost and pairs within one are never built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from deckmart.llm import words
from deckmart.llm.components import components
from deckmart.llm.staging import staged

SHINGLE = 5
PERCENT = 80
FRAGMENTS = 8
#: Shingles that one task packs before it sends them on, and that one range should hold.
_PACK, _RANGE = 1_500_000, 1_000_000
_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, SHINGLE, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order.

    A text with fewer than five words has its whole word sequence as its only shingle;
    one without words has none.
    """
    for _, data, offsets in words.slices(texts):
        found = words.find_words(data, offsets, words.NOT_BLANK)
        hashes = found.hashes(found.starts, found.ends)
        first = found.first_words()
        full = max(0, len(hashes) - SHINGLE + 1)
        sums = np.zeros(full, np.uint64)
        for k in range(SHINGLE):
            sums += hashes[k:k + full] * _FACTORS[k]
        sums = words.mixed(sums)
        for start, end in zip(first[:-1], first[1:]):
            count = end - start
            if count >= SHINGLE:
                yield np.unique(sums[start:end - SHINGLE + 1])
            elif count:
                short = np.sum(hashes[start:end] * _FACTORS[:count], dtype=np.uint64, keepdims=True)
                yield words.mixed(short + np.uint64(count))
            else:
                yield sums[:0]


def _set_key(shingles: np.ndarray) -> int:
    return int(np.sum(words.mixed(shingles + np.uint64(1)), dtype=np.uint64).astype(np.int64))


def shingle_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, class): documents with equal shingle sets share a class.

    The class is null for documents without words.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), _set_key(s) if len(s) else None) for s in shingle_sets(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in sets], pa.int64()),
                 pa.array([k for _, k in sets], pa.int64())], ["doc_id", "n_shingles", "class"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        keys, "doc_id long, n_shingles long, class long")


def _pack(sets: list[np.ndarray], keys: list[int], bits: int) -> pa.RecordBatch:
    """One row per hash range: its shingles in order, and which of the row's classes has each.

    Empties ``sets``, so that the shingles are not held twice.
    """
    sizes = np.array([len(s) for s in sets], np.int32)
    shingles = np.concatenate(sets)
    sets.clear()
    owner = np.repeat(np.arange(len(sizes), dtype=np.uint16), sizes)
    order = np.argsort(shingles)
    shingles, owner = shingles[order], owner[order]
    del order
    part = (shingles >> np.uint64(64 - bits)).astype(np.int32)
    edges = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
    keys = np.array(keys, np.int64)
    rows = []
    for start, end in zip(edges[:-1], edges[1:]):
        here, local = np.unique(owner[start:end], return_inverse=True)
        low = shingles[start:end]
        rows.append((int(part[start]), keys[here].tobytes(), sizes[here].tobytes(),
                     local.astype(np.uint16).tobytes(), low.astype(np.uint32).tobytes(),
                     (low >> np.uint64(32)).astype(np.uint16).tobytes()))
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(
            zip(*rows), [pa.int64()] + [pa.binary()] * 5)],
        ["part", "classes", "sizes", "owner", "low", "high"])


def _shared_in_range(rows: pd.DataFrame) -> pd.DataFrame:
    """The shingles of one hash range that two or more classes have, per class."""
    shingles = np.concatenate([np.frombuffer(row.low, np.uint32).astype(np.int64)
                               | np.frombuffer(row.high, np.uint16).astype(np.int64) << 32
                               for row in rows.itertuples()])
    order = np.argsort(shingles)
    repeated = np.diff(shingles[order]) == 0
    shared = np.zeros(len(shingles), bool)
    shared[order[np.append(repeated, False) | np.append(False, repeated)]] = True
    del order, repeated
    shingles = shingles[shared]
    # most shingles end here; only for the others are the classes unpacked
    classes, sizes, start = [], [], 0
    for row in rows.itertuples():
        owner = np.frombuffer(row.owner, np.uint16)
        kept = owner[shared[start:start + len(owner)]]
        classes.append(np.frombuffer(row.classes, np.int64)[kept])
        sizes.append(np.frombuffer(row.sizes, np.int32)[kept])
        start += len(owner)
    classes, sizes = np.concatenate(classes), np.concatenate(sizes)
    order = np.lexsort((classes, shingles))
    classes, sizes, shingles = classes[order], sizes[order], shingles[order]
    new = np.append(True, (np.diff(classes) != 0) | (np.diff(shingles) != 0))[:len(classes)]
    classes, sizes, shingles = classes[new], sizes[new], shingles[new]
    _, place, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    common = counts[place]
    keep = common > 1
    shingles = shingles | (rows["part"].iloc[0] & 0x7FFF) << 48
    classes, sizes, shingles, common = classes[keep], sizes[keep], shingles[keep], common[keep]
    order = np.argsort(classes, kind="stable")
    classes, sizes, shingles, common = classes[order], sizes[order], shingles[order], common[order]
    edges = np.flatnonzero(np.diff(classes, prepend=classes[0] - 1)) if len(classes) else np.zeros(0, int)
    return pd.DataFrame({
        "class": classes[edges], "n": sizes[edges].astype(np.int64),
        "shingles": pd.Series(np.split(shingles, edges[1:]) if len(classes) else [], dtype=object),
        "counts": pd.Series(np.split(common.astype(np.int32), edges[1:]) if len(classes) else [], dtype=object)})


def shared_shingles(docs: DataFrame, total: int) -> DataFrame:
    """(class, n, shingles, counts): shingles that several classes have, and in how many."""
    bits = max(1, (total // _RANGE).bit_length())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, keys, known, held = [], [], set(), 0
        for batch in batches:
            for shingles in shingle_sets(batch.column(0)):
                key = _set_key(shingles)
                if not len(shingles) or key in known:
                    continue
                sets.append(shingles)
                keys.append(key)
                known.add(key)
                held += len(shingles)
                if held >= _PACK or len(sets) == 1 << 16:
                    yield _pack(sets, keys, bits)
                    sets, keys, known, held = [], [], set(), 0
        if sets:
            yield _pack(sets, keys, bits)

    packed = docs.select("text").mapInArrow(
        pack, "part long, classes binary, sizes binary, owner binary, low binary, high binary")
    return packed.groupBy("part").applyInPandas(
        _shared_in_range, "class long, n long, shingles array<long>, counts array<int>")


def _reaches(overlap: Column, n: Column, m: Column) -> Column:
    """Whether this overlap gives sets of sizes n and m the required similarity."""
    return overlap * (100 + PERCENT) >= (n + m) * PERCENT


def _within_bounds() -> Column:
    """What rows x and y that meet at a shingle must fulfil to be similar."""
    x, y = F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place")
    return _reaches(F.least(x, y), F.col("x.n"), F.col("y.n"))


def _pairs(joined: DataFrame) -> DataFrame:
    """Distinct pairs, the smaller class first."""
    ordered = F.col("x.class") < F.col("y.class")
    one, two = F.struct("x.class", "x.n"), F.struct("y.class", "y.n")
    return joined.select(F.when(ordered, one).otherwise(two).alias("a"),
                         F.when(ordered, two).otherwise(one).alias("b")).distinct()


def _verified(pairs: DataFrame, segments: DataFrame) -> DataFrame:
    """Pairs (a, b) whose partial overlaps, summed over all fragments, reach the similarity."""
    a, b = segments.alias("s"), segments.alias("t")
    partial = (
        pairs.join(a, F.col("a.class") == F.col("s.class"))
        .join(b, (F.col("b.class") == F.col("t.class")) & (F.col("s.fragment") == F.col("t.fragment")))
        .select("a", "b", F.size(F.array_intersect("s.shingles", "t.shingles")).alias("part")))
    return (partial.groupBy("a", "b").agg(F.sum("part").alias("overlap"))
            .filter(_reaches(F.col("overlap"), F.col("a.n"), F.col("b.n")))
            .select(F.col("a.class").alias("a"), F.col("b.class").alias("b")))


def _ordered_shingles(shared: DataFrame) -> DataFrame:
    """(class, n, place, rank, shingle) of classes that can have a partner at all.

    ``place`` counts from 0 in the global order; shingles of one class only come first.
    """
    able = F.sum(F.size("shingles")).alias("common")
    live = shared.groupBy("class", "n").agg(
        F.array_sort(F.flatten(F.collect_list(F.arrays_zip("counts", "shingles")))).alias("items"))
    candidates = shared.groupBy("class").agg(able, F.first("n").alias("_n")).filter(
        F.col("common") * 100 >= F.col("_n") * PERCENT).select("class")
    return (live.join(candidates, "class", "left_semi")
            .select("class", "n", (F.col("n") - F.size("items")).alias("own"), F.posexplode("items"))
            .select("class", "n", (F.col("own") + F.col("pos")).alias("place"),
                    F.col("col.counts").alias("rank"), F.col("col.shingles").alias("shingle")))


def class_links(shared: DataFrame) -> DataFrame:
    """Links (a, b) between classes that join all similar ones into the same components."""
    items = staged(_ordered_shingles(staged(shared, "shingles-shared")), "shingles-ordered")
    order = F.struct("rank", "shingle")
    cuts = items.select(F.percentile_approx(
        F.col("rank").cast("double") + F.pmod("shingle", F.lit(1 << 20)) / (1 << 20),
        [k / FRAGMENTS for k in range(1, FRAGMENTS)])).first()[0] or []
    height = F.col("rank").cast("double") + F.pmod("shingle", F.lit(1 << 20)) / (1 << 20)
    fragment = sum(((height > cut).cast("int") for cut in sorted(set(cuts))), F.lit(0))
    segments = staged(items.groupBy("class", fragment.alias("fragment")).agg(
        F.collect_list("shingle").alias("shingles")), "shingles-segments")
    prefix = F.col("n") - F.ceil(F.col("n") * PERCENT / 100) + 1
    heads = staged(items.filter(F.col("place") < prefix).drop("rank"), "shingles-heads")

    lead = heads.groupBy("shingle").agg(F.min(F.struct("place", "class", "n")).alias("lead")).select(
        "shingle", "lead.place", "lead.class", "lead.n")
    first = _pairs(heads.alias("x").join(lead.alias("y"), F.col("x.shingle") == F.col("y.shingle"))
                   .filter(F.col("x.class") != F.col("y.class")).filter(_within_bounds()))
    links = staged(_verified(staged(first, "shingles-pairs"), segments), "shingles-links")

    roots = components(links)
    rooted = staged(heads.join(roots, F.col("class") == F.col("node"), "left").select(
        "class", "n", "place", "shingle", F.coalesce("root", "class").alias("root")), "shingles-rooted")
    mixed = rooted.groupBy("shingle").agg(F.min("root").alias("main"), F.max("root").alias("_last")).filter(
        "main != _last").select("shingle", "main")
    rooted = rooted.join(mixed, "shingle")
    # every pair across components has a side outside the shingle's main component
    second = _pairs(
        rooted.filter("root != main").alias("x").join(rooted.alias("y"), (
            F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.root") != F.col("y.root"))
            & ((F.col("y.root") == F.col("y.main")) | (F.col("x.class") < F.col("y.class")))
            & _within_bounds()))
    return links.unionByName(_verified(staged(second, "shingles-pairs"), segments))


def similar_documents(docs: DataFrame) -> DataFrame:
    """One row per document: shingle set size, and the smallest ``doc_id`` reachable by links.

    Words are runs of non-blank characters, with A-Z read as lower case.  Null and blank
    texts have no shingles and are linked with nothing.  An empty table gives no rows.
    """
    classes = staged(shingle_classes(docs), "shingles-classes")
    total = classes.agg(F.sum("n_shingles")).first()[0] or 0
    roots = components(class_links(shared_shingles(docs, total)))
    grouped = (classes.filter("class is not null").groupBy("class").agg(F.min("doc_id").alias("least"))
               .join(roots, F.col("class") == F.col("node"), "left")
               .withColumn("root", F.coalesce("root", "class")))
    least = grouped.groupBy("root").agg(F.min("least").alias("component"))
    found = staged(grouped.join(least, "root").select("class", "component"), "shingles-components")
    return classes.join(found, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame) -> DataFrame:
    """The documents of which no similar one has a smaller ``doc_id``, columns unchanged.

    Rows without a ``doc_id`` or without words stay; of rows that repeat a ``doc_id``, all stay.
    """
    losers = similar_documents(docs).filter("component_id < doc_id").select(
        F.col("doc_id").alias("_similar_id"))
    return docs.join(losers, F.col("doc_id") == F.col("_similar_id"), "left_anti")
