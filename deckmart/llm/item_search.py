"""The best documents for every benchmark item, ranked by words in whole numbers.

Documents are read once into term vectors.  Each task then takes its share of them in blocks
and builds an inverted index of every block.  A query treats its terms in two ways:

* The short lists are added up term by term into accumulators, one sum per document.
* The accumulators then act as one more list beside the long ones.  Documents are visited in
  order, a range at a time, and a range is skipped in all lists at once when the highest sums
  and weights within it cannot reach the k-th best score so far.

That score carries over from block to block of a task.  Scores use counts of all documents, so
the best of all tasks are the best of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from deckmart.llm import words
from deckmart.llm.benchmark_items import BLOCK_BYTES, item_blocks
from deckmart.llm.decontamination import WORD_BYTES
from deckmart.llm.staging import staged

#: Documents in one index, and in one range that is skipped or scored as a whole.
INDEX_ROWS, RANGE_ROWS = 65_536, 64


def term_vectors(docs: DataFrame) -> DataFrame:
    """(doc_id, length, terms, counts): hashes of the different terms of whole texts, and their counts."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in words.slices(batch.column(1)):
                found = words.find_words(data, offsets, WORD_BYTES)
                term = found.hashes(found.starts, found.ends).view(np.int64)
                order = np.lexsort((term, found.doc))
                doc, term = found.doc[order], term[order]
                new = np.append(True, (np.diff(term) != 0) | (np.diff(doc) != 0))[:len(term)]
                first = np.flatnonzero(new)
                edges = pa.array(np.searchsorted(doc[first], np.arange(len(offsets))), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(offsets) - 1),
                    pa.array(np.diff(found.first_words()), pa.int64()),
                    pa.ListArray.from_arrays(edges, pa.array(term[first])),
                    pa.ListArray.from_arrays(edges, pa.array(np.diff(np.append(first, len(term))), pa.int32()))],
                    ["doc_id", "length", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        read, "doc_id long, length long, terms array<long>, counts array<int>")


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers from each ``first`` up to its ``last``, exclusive, in one array."""
    count = last - first
    return np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)


@dataclass
class Best:
    """The k best documents found so far; equal scores by smaller id."""

    k: int
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def least(self) -> int:
        """The score that a document must reach to be among the best."""
        return int(self.scores[-1]) if len(self.ids) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids, ids), np.append(self.scores, scores)
        order = np.lexsort((ids, -scores))[:self.k]
        self.ids, self.scores = ids[order], scores[order]


class TermIndex:
    """Postings of the asked terms in one block of documents, in document order."""

    def __init__(self, ids: np.ndarray, norms: np.ndarray, sizes: np.ndarray, terms: np.ndarray,
                 counts: np.ndarray, vocabulary: np.ndarray):
        at = np.minimum(np.searchsorted(vocabulary, terms), max(0, len(vocabulary) - 1))
        asked = np.flatnonzero(vocabulary[at] == terms) if len(vocabulary) else np.zeros(0, int)
        doc, term, count = np.repeat(np.arange(len(ids)), sizes)[asked], at[asked], counts[asked].astype(np.int64)
        by_term = np.argsort(term, kind="stable")
        self.ids, self.doc, count = ids, doc[by_term], count[by_term]
        self.gain = 1_000_000_000 * count // (1000 * count + 8 * norms[self.doc])
        self.starts = np.searchsorted(term[by_term], np.arange(len(vocabulary) + 1))
        self.ranges = -(-len(ids) // RANGE_ROWS)
        self.long: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def long_list(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each range of documents begins in a term's postings, and its highest gain."""
        if term not in self.long:
            a, b = self.starts[term], self.starts[term + 1]
            edges = a + np.searchsorted(self.doc[a:b], np.arange(self.ranges + 1) * RANGE_ROWS)
            self.long[term] = edges, _highest(self.gain, edges)
        return self.long[term]

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Bring the best documents of this block into ``best``."""
        lengths = self.starts[terms + 1] - self.starts[terms]
        used = (lengths > 0) & (weights > 0)
        terms, weights, lengths = terms[used], weights[used], lengths[used]
        short = lengths <= self.ranges
        parts = _ranges(self.starts[terms[short]], self.starts[terms[short] + 1])
        doc, where = np.unique(self.doc[parts], return_inverse=True)
        sums = np.zeros(len(doc), np.int64)
        np.add.at(sums, where, self.gain[parts] * np.repeat(weights[short], lengths[short]))
        edges = np.searchsorted(doc, np.arange(self.ranges + 1) * RANGE_ROWS)
        bound = _highest(sums, edges)
        lists = [(weight, *self.long_list(term)) for term, weight in zip(terms[~short], weights[~short])]
        for weight, _, highest in lists:
            bound = bound + weight * highest
        at, width = 0, 8
        while at < self.ranges:
            chosen = at + np.flatnonzero(bound[at:at + width] >= best.least())
            at, width = at + width, 2 * width
            if not len(chosen):
                continue
            total = np.zeros((len(chosen) + 1) * RANGE_ROWS, np.int64)
            place = np.full(self.ranges, len(chosen))
            place[chosen] = np.arange(len(chosen))
            kept = _ranges(edges[chosen], edges[chosen + 1])
            total[_slot(place, doc[kept])] = sums[kept]
            for weight, begin, _ in lists:
                kept = _ranges(begin[chosen], begin[chosen + 1])
                total[_slot(place, self.doc[kept])] += weight * self.gain[kept]
            hit = np.flatnonzero(total >= best.least())
            best.add(self.ids[chosen[hit // RANGE_ROWS] * RANGE_ROWS + hit % RANGE_ROWS], total[hit])


def _slot(place: np.ndarray, doc: np.ndarray) -> np.ndarray:
    return place[doc // RANGE_ROWS] * RANGE_ROWS + doc % RANGE_ROWS


def _highest(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The highest value between each two edges, 0 where there is none."""
    found, filled = np.zeros(len(edges) - 1, np.int64), np.diff(edges) > 0
    if filled.any():
        found[filled] = np.maximum.reduceat(values[:edges[-1]], edges[:-1][filled])
    return found


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Gather record batches to tables of about ``INDEX_ROWS`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= INDEX_ROWS:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` best documents of every item: (item_id, rank, doc_id, score).

    An item asks for each of its terms once.  Items without terms, and documents that share no
    weighted term with an item, give no rows; so do null texts and empty tables.  Equal scores
    go by ascending ``doc_id``.  Repeated documents are ranked one by one; rows that share an
    ``item_id`` are one item.  Other columns are ignored.
    """
    vectors = staged(term_vectors(docs), "item-search-terms")
    count, total = vectors.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    found = [_best_of_block(vectors, block, count, total, k) for block in item_blocks(items, block_bytes)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    kind = items.schema["item_id"].dataType
    return (staged(result, "item-search-found").withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k)
            .select(F.col("item").cast(kind).alias("item_id"), "rank", "doc_id", "score"))


def _best_of_block(vectors: DataFrame, block: dict[str | None, list[str]], count: int, total: int,
                   k: int) -> DataFrame:
    """The best documents that each task finds for one block of items."""
    asked = {}
    for name, texts in block.items():
        data = np.frombuffer("\n".join(texts).encode(), np.uint8)
        found = words.find_words(data, np.array([0, len(data)]), WORD_BYTES)
        asked[name] = np.unique(found.hashes(found.starts, found.ends).view(np.int64))
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.int64), *asked.values()]))
    terms = vectors.sparkSession.createDataFrame(pa.table({"term": vocabulary}))
    spread = dict(vectors.select(F.explode("terms").alias("term")).join(terms, "term", "left_semi")
                  .groupBy("term").count().collect())  # at most one row per term of the block
    weight = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * spread.get(t, 0) + 1)))
                       for t in vocabulary.tolist()], np.int64)
    queries = [(name, np.searchsorted(vocabulary, value)) for name, value in asked.items() if len(value)]

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries]
        for table in _blocks(batches):
            table = table.combine_chunks()
            lengths, sizes = (c.to_numpy() for c in (table["length"], pc.list_value_length(table["terms"])))
            ids = table["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
            lists = [pc.list_flatten(table[c]).to_numpy() for c in ("terms", "counts")]
            index = TermIndex(ids, 10 + 90 * lengths * count // max(total, 1), sizes, *lists, vocabulary)
            for (_, known), found in zip(queries, best):
                index.search(known, weight[known], found)
        for (name, _), found in zip(queries, best):
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(found.ids), pa.string()), pa.array(found.ids), pa.array(found.scores)],
                ["item", "doc_id", "score"])

    return vectors.mapInArrow(answer, "item string, doc_id long, score long")
