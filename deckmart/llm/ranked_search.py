"""Exact top-k search with BM25 over sharded inverted indexes.

Documents are packed into shards of bounded size where they are read.  Each shard is one row
with an inverted index, written once.  Its postings are grouped in blocks of documents, with the
highest term weight of every block.  Queries are packed into rows too, and every pair of rows is
read from these two tables, so neither documents nor queries are copied for one another.

A query sums the maxima to an upper bound per block and scores blocks from the highest
bound down, in growing batches.  It stops where the bound is below the k-th best score so far, so
skipped documents can never be among the best.  Term weights use document counts and lengths
of the whole corpus, which makes scores comparable: the best k over all shards are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from deckmart.llm import words
from deckmart.llm.staging import staged

K1, B = 1.2, 0.75
_BLOCK = 64
#: Most documents of a shard (their numbers take 16 bits), and queries of one row.
SHARD_ROWS, QUERY_ROWS = 16_384, 2_048
#: A shard with this many postings takes no further documents.
SHARD_POSTINGS = 2_000_000

_SHARD = "ids array<long>, lengths array<long>, terms array<long>, found array<int>, docs binary, counts binary"


def _read_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct term hashes of whole texts, in order, from batches of (doc_id, text)."""
    for batch in batches:
        for row, data, offsets in words.slices(batch.column(1)):
            found = words.find_words(data, offsets, words.NOT_BLANK)
            hashes, first = found.hashes(found.starts, found.ends).view(np.int64), found.first_words()
            parts = [np.unique(hashes[a:b], return_counts=True) for a, b in zip(first, first[1:])]
            edges = pa.array(np.cumsum([0] + [len(t) for t, _ in parts]), pa.int32())
            terms, counts = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(row, len(parts)), pa.array(np.diff(first), pa.int64()),
                pa.ListArray.from_arrays(edges, pa.array(terms)),
                pa.ListArray.from_arrays(edges, pa.array(counts.astype(np.int32)))],
                ["doc_id", "length", "terms", "counts"])


def term_vectors(docs: DataFrame) -> DataFrame:
    """(doc_id, length, terms, counts) of every document."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _read_vectors, "doc_id long, length long, terms array<long>, counts array<int>")


def _shard(vectors: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One shard as a row: documents by length, and for each term its documents with counts."""
    ids, lengths, terms, counts = pa.Table.from_batches(vectors).combine_chunks().columns
    order = np.argsort(lengths.to_numpy(), kind="stable")
    place = np.empty(len(order), np.uint16)
    place[order] = np.arange(len(order))
    doc = np.repeat(place, pc.list_value_length(terms).to_numpy())
    term, count = (pc.list_flatten(c).to_numpy() for c in (terms, counts))
    by_term = np.lexsort((doc, term))
    known, found = np.unique(term, return_counts=True)
    lists = [ids.take(pa.array(order)).combine_chunks(), lengths.to_numpy()[order], known, found.astype(np.int32)]
    return pa.RecordBatch.from_arrays(
        [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x) if isinstance(x, np.ndarray) else x)
         for x in lists] + [pa.array([x[by_term].tobytes()], pa.binary()) for x in (doc, count)],
        [c.split()[0] for c in _SHARD.split(", ")])


def index_shards(docs: DataFrame) -> DataFrame:
    """The inverted index of all documents, one row per shard."""
    most, full = SHARD_ROWS, SHARD_POSTINGS

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, postings = [], 0, 0
        for batch in _read_vectors(batches):
            while len(batch):
                part, batch = batch[:most - rows], batch[most - rows:]
                held.append(part)
                rows, postings = rows + len(part), postings + len(part.column(2).flatten())
                if rows == most or postings >= full:
                    yield _shard(held)
                    held, rows, postings = [], 0, 0
        if held:
            yield _shard(held)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, _SHARD)


class ShardIndex:
    """Inverted index of one shard, with block maxima."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, terms: np.ndarray, found: np.ndarray,
                 docs: bytes, counts: bytes, mean_length: float):
        self.ids, self.terms = ids, terms
        self.doc = np.frombuffer(docs, np.uint16).astype(np.int32)
        count = np.frombuffer(counts, np.int32).astype(np.float64)
        norm = K1 * (1 - B + B * lengths / max(mean_length, 1e-9))
        self.weight = count * (K1 + 1) / (count + norm[self.doc])
        self.starts = np.append(0, np.cumsum(found, dtype=np.int64))
        block = self.doc // _BLOCK
        new = np.diff(block, prepend=-1) != 0
        new[self.starts[:-1]] = True
        edge = np.flatnonzero(new)
        self.block, self.block_starts = block[edge], np.append(edge, len(block))
        self.block_max = np.maximum.reduceat(self.weight, edge) if len(edge) else self.weight
        self.term_blocks = np.searchsorted(edge, self.starts)
        self.blocks = -(-len(ids) // _BLOCK)

    def search(self, terms: np.ndarray, idf: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best documents; equal scores by smaller id."""
        at = np.minimum(np.searchsorted(self.terms, terms), max(0, len(self.terms) - 1))
        known = self.terms[at] == terms if len(self.terms) else np.zeros(len(terms), bool)
        at, idf = at[known], idf[known]
        first, last = self.term_blocks[at], self.term_blocks[at + 1]
        sizes = last - first
        entries = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
        entry_idf = np.repeat(idf, sizes)
        bounds = np.bincount(self.block[entries], self.block_max[entries] * entry_idf, minlength=self.blocks)
        order = np.argsort(-bounds, kind="stable")
        ids, scores, done, width = np.zeros(0, np.int64), np.zeros(0), 0, 4
        while done < len(order):
            batch = order[done:done + width]
            least = scores[-1] - 1e-9 if len(ids) == k else 0.0
            batch = batch[(bounds[batch] > 0) & (bounds[batch] >= least)]
            if not len(batch):
                break
            taken = np.zeros(self.blocks, bool)
            taken[batch] = True
            chosen = np.flatnonzero(taken[self.block[entries]])
            begin = self.block_starts[entries[chosen]]
            count = self.block_starts[entries[chosen] + 1] - begin
            postings = np.arange(count.sum()) + np.repeat(begin - np.cumsum(count) + count, count)
            total = np.bincount(self.doc[postings],
                                self.weight[postings] * np.repeat(entry_idf[chosen], count))
            hit = np.flatnonzero(total)
            ids, scores = np.append(ids, self.ids[hit]), np.append(scores, total[hit])
            best = np.lexsort((ids, -scores.round(9)))[:k]
            ids, scores = ids[best], scores[best]
            done, width = done + width, 2 * width
        return ids, scores


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k best documents for every query: (query_id, rank, doc_id, score).

    ``queries`` has (doc_id, text); a query is the set of words of its whole text.  Words are
    runs of non-blank characters, A-Z as lower case.  Queries without words find nothing, and
    documents that share no word with a query are not returned.
    """
    shards = staged(index_shards(docs).withColumn("shard", F.monotonically_increasing_id()), "search-shards")
    asked = staged(term_vectors(queries), "search-queries")
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    rows, words_in_all = shards.agg(F.sum(F.size("ids")), F.sum(total)).first()
    rows, mean = rows or 0, (words_in_all or 0) / (rows or 1)
    rare = shards.select(F.explode(F.arrays_zip("terms", "found")).alias("one")).groupBy(
        F.col("one.terms").alias("term")).agg(F.sum("one.found").alias("count"))
    idf = F.log(1 + (F.lit(rows) - F.col("count") + 0.5) / (F.col("count") + 0.5))
    groups = -(-asked.count() // QUERY_ROWS) or 1
    weighted = (
        asked.select("doc_id", F.explode("terms").alias("term")).join(rare, "term")
        .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("term", idf.alias("idf")))).alias("items"))
        .groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
        .agg(F.collect_list(F.struct("doc_id", F.col("items.term").alias("terms"), F.col("items.idf").alias("idf")))
             .alias("queries")))
    packed = staged(weighted.select("queries"), "search-weights")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, index = None, None
        for batch in batches:
            for row in batch.to_struct_array():
                if row["shard"].as_py() != last:
                    last = row["shard"].as_py()
                    lists = [row[c].values.to_numpy(zero_copy_only=False) for c in ("ids", "lengths", "terms", "found")]
                    index = ShardIndex(*lists, *(row[c].as_buffer() for c in ("docs", "counts")), mean)
                asked_ids, terms, weights = row["queries"].values.flatten()
                best = [index.search(t.values.to_numpy(), w.values.to_numpy(), k) for t, w in zip(terms, weights)]
                which = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
                yield pa.RecordBatch.from_arrays(
                    [asked_ids.take(pa.array(which)),
                     pa.array(np.concatenate([ids for ids, _ in best]), pa.int64(), from_pandas=True),
                     pa.array(np.concatenate([scores for _, scores in best]))],
                    ["query_id", "doc_id", "score"])

    # the hint keeps both tables in their files: each task reads its own part of either
    found = shards.hint("shuffle_replicate_nl").crossJoin(packed).mapInArrow(
        answer, "query_id long, doc_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.round("score", 9).desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "doc_id", "score")


def twentieth_queries(docs: DataFrame) -> DataFrame:
    """The fixed query set: every document whose id is divisible by 20."""
    return docs.filter(F.col("doc_id") % 20 == 0)
