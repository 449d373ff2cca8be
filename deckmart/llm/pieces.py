"""SentencePiece encoding with n-best segmentation, and exact decoding.

A text is a lattice of vocabulary pieces.  A forward Viterbi pass gives the best score of
every prefix.  These scores are exact heuristics for a backward A* search, which therefore
yields the segmentations in order of their total score and expands nothing in vain.

Pieces never reach across a space that follows other text, so each distinct word of many
documents is searched once and reused, all words of a batch in step.  The n best segmentations
of a text differ from its best one in few words, those whose next choice loses least; only
these words are searched for more than their best segmentation.

Spaces stand for the vocabulary's space mark.  Bytes without a piece become byte pieces, so
decoding gives back every text exactly.
"""

from __future__ import annotations

import heapq
import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from deckmart.llm import words

_MARK = "▁"
_BYTE_COST = 25.0
#: Scores are whole multiples of one unit, so that their sums are exact and ties are ties.
_SCORE_UNITS = 2.0 ** 20


#: Segmentations of each text that are kept unless a caller asks for another number.
N_BEST = 3
#: Searched words that a worker remembers.
_REMEMBERED = 1 << 16


def model_file(folder: str | None = None) -> str:
    """The vocabulary file in ``folder`` (default: the folder named by TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass(frozen=True)
class Vocabulary:
    """Piece bytes (a space for the space mark), ids and log-probabilities."""

    pieces: tuple[bytes, ...]
    ids: tuple[int, ...]
    scores: tuple[float, ...]
    byte_ids: tuple[int, ...]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a SentencePiece model with byte pieces.

        Merge vocabularies store ranks instead of probabilities; for them a piece's
        probability is taken to fall with its rank, as word frequencies do.
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        found, byte_ids = {}, [0] * 256
        for k in range(model.get_piece_size()):
            piece = model.id_to_piece(k)
            if model.is_byte(k):
                byte_ids[int(piece[1:-1], 16)] = k
            elif not (model.is_control(k) or model.is_unknown(k) or model.is_unused(k)):
                found[piece.replace(_MARK, " ").encode()] = (k, model.get_score(k))
        ranked = all(score == int(score) for _, score in found.values())
        if any(b" " in piece.lstrip(b" ") for piece in found):
            raise ValueError("pieces that span several words are not supported")
        return cls(tuple(found), tuple(k for k, _ in found.values()),
                   tuple(-math.log(10 - s) if ranked else s for _, s in found.values()), tuple(byte_ids))

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray]:
        """Next node by node and byte (0: none), and the number of the piece ending at a node."""
        children: list[dict[int, int]] = [{}, {}]
        ends = [-1, -1]
        for number, piece in enumerate(self.pieces):
            node = 1
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    ends.append(-1)
                node = children[node][byte]
            ends[node] = number
        inner = [k for k, below in enumerate(children) if below or k < 2]
        place = {k: i for i, k in enumerate(inner)}
        leaves = (k for k, below in enumerate(children) if not below and k >= 2)
        place.update((k, len(inner) + i) for i, k in enumerate(leaves))
        table = np.zeros((len(inner), 256), np.int32)
        for k in inner:
            for byte, child in children[k].items():
                table[place[k], byte] = place[child]
        piece_at = np.full(len(children), -1, np.int32)
        for k, number in enumerate(ends):
            piece_at[place[k]] = number
        return table, piece_at

    @cached_property
    def tokens(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score, id and length by token number: all pieces, then the 256 single bytes."""
        scores = np.array(self.scores + (min(self.scores) - _BYTE_COST,) * 256)
        scores = np.round(scores * _SCORE_UNITS) / _SCORE_UNITS
        ids = np.array(self.ids + self.byte_ids, np.int32)
        return scores, ids, np.array([len(p) for p in self.pieces] + [1] * 256, np.int32)

    def segmentations(self, data: bytes, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best (score, token numbers) of a byte string, best first."""
        return Lattice(self, np.frombuffer(data, np.uint8), np.array([len(data)])).best(0, n)


class Lattice:
    """All pieces in many words that stand one after the other.

    Every word has a node before each of its bytes and one at its end.  The forward pass goes
    over all words at once and gives the best score up to each node.  With these, a piece's
    loss is what any segmentation through it loses against the best one up to its end.
    """

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, lengths: np.ndarray):
        table, piece_at = vocabulary.trie
        word = np.repeat(np.arange(len(lengths)), lengths)
        begin = np.cumsum(lengths) - lengths
        place = np.arange(len(data)) - begin[word]
        left = lengths[word] - place
        rows, node, step = np.arange(len(data)), np.ones(len(data), np.int32), 0
        single = rows
        sources, sizes, tokens = [], [], []
        while len(rows):
            node = table[node, data[rows + step]]
            step += 1
            hit = piece_at[node] >= 0
            if step == 1:
                single = rows[~hit]
            sources.append(rows[hit])
            sizes.append(np.full(len(sources[-1]), step))
            tokens.append(piece_at[node[hit]])
            going = (node > 0) & (node < len(table)) & (left[rows] > step)
            rows, node = rows[going], node[going]
        source = np.concatenate([*sources, single])
        size = np.concatenate([*sizes, np.ones(len(single), np.int64)])
        token = np.concatenate([*tokens, len(vocabulary.pieces) + data[single].astype(np.int32)])
        score = vocabulary.tokens[0][token]
        start, reach = source + word[source], place[source] + size
        end = start + size
        order = np.argsort(end, kind="stable")
        start, end, reach, score, self.token = start[order], end[order], reach[order], score[order], token[order]

        ahead = np.zeros(len(data) + len(lengths))
        longest = int(lengths.max(initial=0))
        order = np.argsort(reach.astype(np.min_scalar_type(longest)), kind="stable")
        into, value, back = end[order], score[order], start[order]
        heads = np.flatnonzero(np.diff(into, prepend=-1))
        levels = np.searchsorted(reach[order[heads]], np.arange(1, longest + 2))
        edges = np.append(heads, len(order))[levels].tolist()
        for k, (low, high) in enumerate(zip(edges, edges[1:])):
            own = heads[levels[k]:levels[k + 1]]
            ahead[into[own]] = np.maximum.reduceat(ahead[back[low:high]] + value[low:high], own - low)

        self.loss, self.start = ahead[end] - ahead[start] - score, start
        self.first = np.searchsorted(end, np.arange(len(ahead) + 1))
        self.begins = begin + np.arange(len(lengths))
        self.ends = self.begins + lengths
        self.totals = ahead[self.ends]

    def walk(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(token numbers, tokens per word, loss of the second choice) of the best segmentations.

        As the heuristic is exact, the search for the best one only follows pieces that lose
        nothing.  It does so for all words in step, and notes the cheapest way that it passes.
        """
        free = np.flatnonzero(self.loss == 0.0)[::-1]
        pick = np.zeros(len(self.first) - 1, np.int64)
        pick[np.searchsorted(self.first, free, side="right") - 1] = free
        others, nodes = self.loss.copy(), np.flatnonzero(np.diff(self.first))
        others[pick[nodes]] = np.inf
        passed = np.full(len(pick), np.inf)
        if len(nodes):
            passed[nodes] = np.minimum.reduceat(others, self.first[nodes])
        at, steps = self.ends.copy(), []
        counts, gap = np.zeros(len(at), np.int64), np.full(len(at), np.inf)
        rows = np.flatnonzero(at > self.begins)
        while len(rows):
            here = at[rows]
            gap[rows] = np.minimum(gap[rows], passed[here])
            steps.append((rows, self.token[pick[here]]))
            counts[rows] += 1
            at[rows] = self.start[pick[here]]
            rows = rows[at[rows] > self.begins[rows]]
        ends = np.cumsum(counts)
        tokens = np.zeros(int(counts.sum()), np.int32)
        for back, (rows, token) in enumerate(steps):
            tokens[ends[rows] - 1 - back] = token
        return tokens, counts, gap

    def best(self, word: int, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best (score, token numbers) of a word, best first."""
        begin, total = int(self.begins[word]), float(self.totals[word])
        heap = [(0.0, 0, int(self.ends[word]), None)]
        found, order = [], 0
        while heap and len(found) < n:
            lost, _, at, tail = heapq.heappop(heap)
            # follow the pieces that lose nothing more; all others wait for their turn
            while at != begin:
                own, ahead = slice(self.first[at], self.first[at + 1]), None
                for loss, source, token in zip(self.loss[own].tolist(), self.start[own].tolist(),
                                               self.token[own].tolist()):
                    if loss == 0.0 and ahead is None:
                        ahead = source, (token, tail)
                    else:
                        order += 1
                        heapq.heappush(heap, (lost + loss, order, source, (token, tail)))
                at, tail = ahead
            path = []
            while tail:
                path.append(tail[0])
                tail = tail[1]
            found.append((total - lost, path))
        return found


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of many ranges, one after the other."""
    total = int(lengths.sum())
    shift = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    return np.arange(total) + shift


def _cheapest_changes(words_found: list[list], n: int) -> list[tuple[float, dict[int, int]]]:
    """The ``n`` cheapest ways to segment some words otherwise: (score lost, choice by word)."""
    ways: list[tuple[float, dict[int, int]]] = [(0.0, {})]
    for word, found in enumerate(words_found):
        best = found[0][0]
        ways = heapq.nsmallest(n, [(lost + best - score, choice | {word: k} if k else choice)
                                   for lost, choice in ways
                                   for k, (score, _) in enumerate(found)], key=lambda way: way[0])
    return ways


_loaded: dict[int, Vocabulary] = {}


class Encoder:
    """Encodes Arrow text columns; keeps its tables for all batches of a worker."""

    def __init__(self, vocabulary: Vocabulary, n: int = 1):
        key = hash((vocabulary.pieces, vocabulary.scores))
        self.vocabulary, self.n = _loaded.setdefault(key, vocabulary), n
        self.piece_bytes = np.frombuffer(b"".join(vocabulary.pieces) + bytes(range(256)), np.uint8)
        lengths = self.vocabulary.tokens[2].astype(np.int64)
        self.piece_starts = np.cumsum(lengths) - lengths
        self.searched: dict[bytes, list[tuple[float, list[int]]]] = {}

    def _options(self, lattice: Lattice, word: int, data: bytes) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of a word, from the search or from an earlier one."""
        found = self.searched.get(data)
        if found is None:
            if len(self.searched) >= _REMEMBERED:
                self.searched.clear()
            found = self.searched[data] = lattice.best(word, self.n)
        return found

    def encode(self, data: np.ndarray, offsets: np.ndarray):
        """(token numbers, tokens per text, score, score lost by the runner-up, others) of a slice.

        ``others`` lists the second to ``n``-th best (score, token numbers) of each text.
        """
        texts = len(offsets) - 1
        # every text gets the leading space of the vocabulary's first words
        spaced = np.insert(data, offsets[:-1], 32)
        offsets = offsets + np.arange(texts + 1)
        blank = spaced == 32
        first = blank.copy()
        first[1:] &= ~blank[:-1]
        first[offsets[:-1]] = True
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(spaced))
        doc = np.searchsorted(offsets, starts, side="right") - 1
        found = words.find_words(spaced, np.array([0, len(spaced)]), np.zeros(256, bool), lower=False)
        _, kind, place = np.unique(found.hashes(starts, ends), return_index=True, return_inverse=True)
        lengths = ends[kind] - starts[kind]
        lattice = Lattice(self.vocabulary, spaced[_ragged(starts[kind], lengths)], lengths)
        tokens, counts, gaps = lattice.walk()
        per_word = counts[place]
        sequence = tokens[_ragged((np.cumsum(counts) - counts)[place], per_word)]
        sums = np.bincount(doc, per_word, minlength=texts).astype(np.int64)
        score = np.bincount(doc, lattice.totals[place], minlength=texts)
        word_of = np.searchsorted(doc, np.arange(texts + 1))
        lost = np.minimum.reduceat(gaps[place], word_of[:-1])
        others: list[list[tuple[float, np.ndarray]]] = [[] for _ in range(texts)]
        if self.n > 1:
            # only the n - 1 words of a text with the cheapest second choice can take part
            cheap = np.lexsort((gaps[place], doc))
            cheap = cheap[(np.arange(len(doc)) - word_of[doc] < self.n - 1) & np.isfinite(gaps[place[cheap]])]
            begin = np.cumsum(per_word) - per_word
            text_ends = np.cumsum(sums)
            for k, chosen in enumerate(np.split(cheap, np.searchsorted(doc[cheap], np.arange(1, texts)))):
                options = [self._options(lattice, place[w], spaced[starts[w]:ends[w]].tobytes()) for w in chosen]
                for less, choice in _cheapest_changes(options, self.n)[1:]:
                    parts, at = [], text_ends[k] - sums[k]
                    for w, option in sorted((chosen[i], options[i][c][1]) for i, c in choice.items()):
                        parts += [sequence[at:begin[w]], np.array(option, np.int32)]
                        at = begin[w] + per_word[w]
                    others[k].append((score[k] - less, np.concatenate([*parts, sequence[at:text_ends[k]]])))
        return sequence, sums, score, lost, others

    def decode(self, tokens: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(bytes, offsets) of the texts behind token numbers, without their leading space."""
        lengths = self.vocabulary.tokens[2][tokens].astype(np.int64)
        data = self.piece_bytes[_ragged(self.piece_starts[tokens], lengths)]
        edges = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(counts))]
        return np.delete(data, edges[:-1]), edges - np.arange(len(edges))


def _token_lists(ids: np.ndarray, tokens: list[np.ndarray]) -> pa.ListArray:
    """The ids of many token sequences, one list each."""
    edges = np.cumsum([0, *map(len, tokens)])
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()),
                                    pa.array(ids[np.concatenate([np.zeros(0, np.int32), *tokens])]))


def decode_ids(vocabulary: Vocabulary, ids: list[int]) -> str:
    """The text that these token ids stand for."""
    pieces = dict(zip(vocabulary.ids, vocabulary.pieces))
    pieces.update((k, bytes([byte])) for byte, k in enumerate(vocabulary.byte_ids))
    return b"".join(pieces[k] for k in ids)[1:].decode()


def encode_documents(docs: DataFrame, model_path: str | None = None, n: int = N_BEST) -> DataFrame:
    """One row per document with the token ids of its whole text, and its next best segmentations.

    ``score`` is the log-probability of the best segmentation, ``runner_up_loss`` how much
    less the second-best one scores (null if there is only one), and ``exact`` tells
    whether decoding gave back the text.  With ``n`` above 1, ``others`` holds the second to
    ``n``-th best segmentations.  A null text is encoded as an empty one, whose only token is
    the leading space.  Repeated rows are encoded each; an empty table gives no rows.
    """
    vocabulary = Vocabulary.load(model_path or model_file())
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value, n)
        ids = encoder.vocabulary.tokens[1]
        for batch in batches:
            for row, data, offsets in words.slices(batch.column(1)):
                tokens, counts, score, lost, others = encoder.encode(data, offsets)
                again, edges = encoder.decode(tokens, counts)
                same = (np.array_equal(again, data) and np.array_equal(edges, offsets)) or None
                exact = [same or again[a:b].tobytes() == data[c:d].tobytes() for a, b, c, d in zip(
                    edges, edges[1:], offsets, offsets[1:])]
                lists = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids[tokens]))
                columns = [
                    batch.column(0).slice(row, len(counts)), pa.array(counts, pa.int64()), lists,
                    pa.array(score), pa.array(lost, mask=~np.isfinite(lost)), pa.array(exact)]
                if n > 1:
                    every = [other for own in others for other in own]
                    ranked = pa.StructArray.from_arrays(
                        [pa.array([s for s, _ in every], pa.float64()), _token_lists(ids, [t for _, t in every])],
                        ["score", "token_ids"])
                    edges = np.cumsum([0, *map(len, others)])
                    columns.append(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), ranked))
                yield pa.RecordBatch.from_arrays(columns, names[:len(columns)])

    names = ["doc_id", "n_tokens", "token_ids", "score", "runner_up_loss", "exact", "others"]
    schema = "doc_id long, n_tokens long, token_ids array<int>, score double, runner_up_loss double, exact boolean"
    if n > 1:
        schema += ", others array<struct<score: double, token_ids: array<int>>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)
