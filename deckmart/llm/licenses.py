"""Find licenses in whole texts: naming phrases, and wordings that match a template.

Templates are compiled to automata over words.  Mandatory words are single steps, optional
regions can be skipped, and replaceable regions take any words within their limits.  A
text is accepted where an automaton reaches its end, so every mandatory word must be there,
in order.  Automata start only at words with which a template can begin.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from deckmart.llm import words
from deckmart.llm.license_templates import PHRASES, TEMPLATES

#: Letters, digits and everything beyond ASCII.
_WORD = words.byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_ANY = -1
_MARKUP = re.compile(r"<<(optional|end|any:(\d+)-(\d+))>>|([0-9a-z\x80-\U0010ffff]+)", re.I)


@dataclass
class TemplateAutomaton:
    """States in reading order; each has steps (word hash or any, next state) and free moves."""

    steps: list[dict[int, int]] = field(default_factory=lambda: [{}])
    free: list[list[int]] = field(default_factory=lambda: [[]])

    @classmethod
    def compile(cls, template: str) -> TemplateAutomaton:
        made, open_regions = cls(), []
        for mark, low, high, word in _MARKUP.findall(template):
            if word:
                made._step(words.hash_of(word))
            elif mark.lower() == "optional":
                open_regions.append(len(made.steps) - 1)
            elif mark.lower() == "end":
                made.free[open_regions.pop()].append(len(made.steps) - 1)
            else:
                enough = []
                for k in range(int(high)):
                    if k >= int(low):
                        enough.append(len(made.steps) - 1)
                    made._step(_ANY)
                for state in enough:
                    made.free[state].append(len(made.steps) - 1)
        if open_regions:
            raise ValueError("an optional region has no end")
        if _ANY in made.first_words() or made._closed({0}) & {len(made.steps) - 1}:
            raise ValueError("a template must begin with a word")
        return made

    def _step(self, word: int) -> None:
        self.steps[-1][word] = len(self.steps)
        self.steps.append({})
        self.free.append([])

    def _closed(self, states: set[int]) -> set[int]:
        stack, seen = list(states), set(states)
        while stack:
            for state in self.free[stack.pop()]:
                if state not in seen:
                    seen.add(state)
                    stack.append(state)
        return seen

    def first_words(self) -> set[int]:
        return {word for state in self._closed({0}) for word in self.steps[state]}

    def match(self, hashes: np.ndarray) -> int:
        """Number of words of the longest accepted beginning; 0 if there is none."""
        states, longest = self._closed({0}), 0
        for k, word in enumerate(hashes):
            word = int(word)
            states = self._closed({self.steps[s][w] for s in states for w in (word, _ANY)
                                   if w in self.steps[s]})
            if not states:
                break
            if len(self.steps) - 1 in states:
                longest = k + 1
        return longest


def _phrase_places(hashes: np.ndarray, doc: np.ndarray, phrase: list[int]) -> np.ndarray:
    """Where the words of a phrase stand consecutively in one document."""
    count = max(0, len(hashes) - len(phrase) + 1)
    hit = doc[:count] == doc[len(phrase) - 1:len(phrase) - 1 + count]
    for k, word in enumerate(phrase):
        hit &= hashes[k:k + count] == np.uint64(word)
    return np.flatnonzero(hit)


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """One row per document with its license phrases and matched templates.

    Texts are read whole, A-Z as lower case, null as empty.  ``n_base`` counts all places of
    phrases, ``first_word`` and ``last_word`` are the smallest and largest word number at
    which one starts.  ``labels`` adds the labels of matched templates, ``matches`` lists
    them with word ranges.  The score is 1 for a matched template, 0.5 for a phrase alone.
    """
    phrase_hashes = [([words.hash_of(w) for w in phrase.split()], label)
                     for phrase, label in phrases.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = {label: TemplateAutomaton.compile(t) for label, t in templates.items()}
        starts_of = {w for a in automata.values() for w in a.first_words()}
        starts_of = np.array(sorted(starts_of), np.uint64)
        for batch in batches:
            for row, data, offsets in words.slices(batch.column(1)):
                found = words.find_words(data, offsets, _WORD)
                hashes, first = found.hashes(found.starts, found.ends), found.first_words()
                base: list[set] = [set() for _ in offsets[1:]]
                places: list[list] = [[] for _ in offsets[1:]]
                matches: list[list] = [[] for _ in offsets[1:]]
                for phrase, label in phrase_hashes:
                    for at in _phrase_places(hashes, found.doc, phrase):
                        doc = found.doc[at]
                        base[doc].add(label)
                        places[doc].append(int(at - first[doc]))
                for at in np.flatnonzero(np.isin(hashes, starts_of)):
                    doc = found.doc[at]
                    for label, automaton in automata.items():
                        length = automaton.match(hashes[at:min(first[doc + 1], at + len(automaton.steps))])
                        if length:
                            begin = int(at - first[doc])
                            matches[doc].append((label, begin, begin + length))
                full = [base[k] | {m[0] for m in matches[k]} for k in range(len(base))]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(base)), pa.array(np.diff(first), pa.int64()),
                    pa.array([len(p) for p in places], pa.int64()),
                    pa.array([min(p, default=None) for p in places], pa.int64()),
                    pa.array([max(p, default=None) for p in places], pa.int64()),
                    pa.array([",".join(sorted(b)) for b in base]),
                    pa.array([",".join(sorted(f)) for f in full]),
                    pa.array([1.0 if m else 0.5 if p else 0.0 for m, p in zip(matches, places)]),
                    pa.array([",".join(f"{n}:{a}:{b}" for n, a, b in m) for m in matches])],
                    ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels",
                     "labels", "score", "matches"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double, matches string")
