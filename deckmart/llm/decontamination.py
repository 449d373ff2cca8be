"""Find passages of benchmark items in training documents, and cut them out.

Every task indexes its share of the documents, a few megabytes at a time, as a ``WordIndex``
and searches it for all windows of ten consecutive words of all items.  Places that overlap or
touch are merged to removal spans.  Words that no item holds can be part of no match; a run of
them is one foreign word in the index.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from deckmart.llm import words
from deckmart.llm.benchmark_items import BLOCK_BYTES, item_blocks
from deckmart.llm.staging import staged
from deckmart.llm.word_index import WordIndex

WINDOW = 10
#: Words of lower-cased text: digits, letters and everything beyond ASCII.
WORD_BYTES = words.byte_set((48, 57), (97, 122), (128, 255))

_FOUND = ("n_words long, hit_words array<int>, items array<string>, before array<string>, "
          "spans array<struct<start:int,end:int>>")


@dataclass
class Phrases:
    """All different windows of a block of items, as numbers in its sorted vocabulary."""

    vocabulary: np.ndarray
    windows: np.ndarray
    #: Pairs (window, item), ordered by window.
    pairs: np.ndarray
    names: np.ndarray

    @classmethod
    def of(cls, items: dict[str | None, list[str]], size: int) -> Phrases:
        names = sorted(items, key=lambda name: (name is not None, name))
        hashes, owner = [], []
        for number, name in enumerate(names):
            for text in items[name]:
                data = np.frombuffer(text.encode(), np.uint8)
                found = words.find_words(data, np.array([0, len(data)]), WORD_BYTES)
                if len(found.starts):
                    hashes.append(found.hashes(found.starts, found.ends))
                    owner.append(number)
        vocabulary = np.unique(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64)
        rows, of = [np.zeros((0, size), np.int64)], [np.zeros(0, np.int64)]
        for value, number in zip(hashes, owner):
            # 1 stands for foreign words, 0 fills up short phrases
            known = np.searchsorted(vocabulary, value) + 2
            if len(known) < size:
                known = np.append(np.zeros(size - len(known), np.int64), known)
            rows.append(np.lib.stride_tricks.sliding_window_view(known, size))
            of.append(np.full(len(rows[-1]), number))
        windows, which = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        pairs = np.unique(np.stack([which.ravel(), np.concatenate(of)], 1), axis=0)
        return cls(vocabulary, windows, pairs, np.array([name or "" for name in names], object))


def _indexed_text(found: words.Words, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the words, a foreign word after each document, and each number's word."""
    value = found.hashes(found.starts, found.ends)
    at = np.minimum(np.searchsorted(vocabulary, value), len(vocabulary) - 1)
    text = np.ones(len(value) + len(found.offsets), np.int64)
    word = np.zeros(len(text), np.int64)
    place = np.arange(len(value)) + found.doc
    text[place] = np.where(vocabulary[at] == value, at + 2, 1)
    word[place] = np.arange(len(value))
    keep = (text > 1) | np.append(True, text[:-1] > 1)
    return text[keep], word[keep]


def _matches(found: words.Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Which words lie in a match, and the pairs (document, item) with one."""
    if not len(found.starts) or not len(phrases.windows):
        return np.zeros(len(found.starts), bool), np.zeros((0, 2), np.int64)
    text, word = _indexed_text(found, phrases.vocabulary)
    which, place = WordIndex(text, len(phrases.vocabulary) + 1).find(phrases.windows)
    first = word[place]
    length = (phrases.windows[which] > 0).sum(1)
    edges = np.bincount(first, minlength=len(found.starts) + 1) - np.bincount(
        first + length, minlength=len(found.starts) + 1)
    seen = np.unique(np.stack([found.doc[first], which], 1), axis=0)
    begin, end = (np.searchsorted(phrases.pairs[:, 0], seen[:, 1], side) for side in ("left", "right"))
    count = end - begin
    pair = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(begin, count)
    return np.cumsum(edges)[:-1] > 0, np.unique(
        np.stack([np.repeat(seen[:, 0], count), phrases.pairs[pair, 1]], 1), axis=0)


def _lists(owner: np.ndarray, values: pa.Array, size: int) -> pa.ListArray:
    """One list for each of ``size`` owners; ``owner`` is in ascending order."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(size + 1)), pa.int32()), values)


def _scan(rows: DataFrame, phrases: Phrases) -> DataFrame:
    """Add the matches of one block of items to those that ``rows`` already has."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            earlier = batch.column("hit_words")
            for row, data, offsets in words.slices(batch.column("text")):
                size = len(offsets) - 1
                found = words.find_words(data, offsets, WORD_BYTES)
                hit, pairs = _matches(found, phrases)
                start = found.first_words()
                old = earlier.slice(row, size)
                counts = old.value_lengths().to_numpy(zero_copy_only=False)
                hit[np.repeat(start[:-1], counts) + old.flatten().to_numpy(zero_copy_only=False)] = True
                at = np.flatnonzero(hit)
                doc = found.doc[at]
                # code points before every byte; neighbours in one document share a span
                points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                new = np.append(True, (np.diff(at) > 1) | (np.diff(doc) > 0))[:len(at)]
                last = np.append(new[1:], True)[:len(at)]
                base = points[offsets[doc[new]]]
                spans = pa.StructArray.from_arrays(
                    [pa.array(points[edge] - base, pa.int32())
                     for edge in (found.starts[at[new]], found.ends[at[last]])], ["start", "end"])
                yield pa.RecordBatch.from_arrays([
                    batch.column("row").slice(row, size), batch.column("text").slice(row, size),
                    pa.array(np.diff(start), pa.int64()),
                    _lists(doc, pa.array(at - start[doc], pa.int32()), size),
                    _lists(pairs[:, 0], pa.array(phrases.names[pairs[:, 1]], pa.string()), size),
                    batch.column("items").slice(row, size), _lists(doc[new], spans, size)],
                    ["row", "text", "n_words", "hit_words", "items", "before", "spans"])

    kind = rows.schema["row"].dataType.simpleString()
    return rows.select("row", "text", "hit_words", "items").mapInArrow(
        scan, f"row {kind}, text string, {_FOUND}").withColumn("items", F.array_distinct(F.concat("before", "items"))).drop("before")


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Matches of each document: (row, text, n_words, hit_words, items, spans).

    ``row`` holds all columns of the document.  ``hit_words`` are the numbers of the words
    inside a match, ``spans`` the merged code point ranges to remove, ``items`` the ids found.
    An item of fewer than ``window`` words counts as one phrase, one without words never
    matches.  Null texts have no words; repeated documents are treated alike.  Items are
    carried to the tasks in blocks of bounded size, one pass over the documents for each.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), docs["text"].alias("text"),
                       F.array().cast("array<int>").alias("hit_words"),
                       F.array().cast("array<string>").alias("items"))
    for number, block in enumerate(item_blocks(items, block_bytes)):
        if number:
            rows = staged(rows, "benchmark-matches")
        rows = _scan(rows, Phrases.of(block, window))
    return rows


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document: words, words inside benchmark passages, and the items found.

    See ``benchmark_matches`` for unusual rows; an empty table gives no rows.  Items with a
    null id count as one item with an empty name.
    """
    found = benchmark_matches(docs.select("doc_id", "text"), items)
    return found.select(
        "row.doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"), "spans")


def remove_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without the benchmark passages in their texts; other columns unchanged."""
    edges = F.expr("transform(sequence(0, size(spans)), i -> struct("
                   "if(i = 0, 0, spans[i - 1].end) as start, "
                   "if(i = size(spans), length(text), spans[i].start) as end))")
    kept = F.concat_ws("", F.transform(edges, lambda e: F.substring(
        F.col("text"), e["start"] + 1, e["end"] - e["start"])))
    return benchmark_matches(docs, items).select(*[
        F.when(F.size("spans") > 0, kept).otherwise(F.col("text")).alias(name) if name == "text"
        else F.col("row").getField(name).alias(name) for name in docs.columns])
