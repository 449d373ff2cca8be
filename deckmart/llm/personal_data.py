"""Find personal data: exact rules, and a character tagger that adds what the rules miss.

The rules find e-mail addresses, IP addresses, card numbers and phone numbers.  A character
BiLSTM with CRF transitions learns from labelled spans what such data looks like, and adds
spans that no rule found.  It reads overlapping windows around every digit and ``@``; no
span of these kinds is without one.  Where windows overlap, each character takes the tag of
the window in which it is farthest from an edge.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from deckmart.llm.tagger import CharTagger, char_classes

KINDS = ("email", "ip", "card", "phone")
#: The tagger trains on at most so many passages of so many characters.
SAMPLE_ROWS, PASSAGE = 600, 4_000
_WINDOW, _STRIDE, _BATCH = 64, 32, 2048

# The first run is read whole whether or not the rest follows, so that a run of any length is
# read once; matches without the rest are no addresses.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9]++((\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]+")
_NOT_DIGIT = re.compile(r"[^0-9]")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = 0
    for k, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + k % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """Spans by fixed rules, by kind and start; matches that fail a check are dropped."""
    spans: list[Span] = []
    if "@" in text:
        spans += [("email", *m.span()) for m in _EMAIL.finditer(text) if m[1]]
    if not _TRIGGER.search(text):
        return spans
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if m[1] and all(
        len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split(".")))]
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = _NOT_DIGIT.sub("", match[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *match.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text)
                  if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return spans


def _window_starts(text: str) -> list[int]:
    """Starts of overlapping windows that cover every digit and ``@`` with room around it."""
    places = {place for m in _TRIGGER.finditer(text)
              for place in range(m.start() // _STRIDE, (m.end() - 1) // _STRIDE + 1)}
    return sorted({max(0, (p + k) * _STRIDE) for p in places for k in (-1, 0)})


def _windows(texts: Iterable[str]) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Character classes of all windows, and each window's (text number, start)."""
    rows, origins = [], []
    for number, text in enumerate(texts):
        starts = _window_starts(text)
        if not starts:
            continue
        padded = np.append(char_classes(text), np.zeros(_WINDOW, np.int8))
        rows += [padded[s:s + _WINDOW] for s in starts]
        origins += [(number, s) for s in starts]
    return np.array(rows, np.int8).reshape(-1, _WINDOW), origins


def fit_tagger(labelled: Iterable[tuple[str, list[Span]]], epochs: int = 5) -> CharTagger:
    """Train on texts with their spans (kind, start, end)."""
    labelled = list(labelled)
    x, origins = _windows(text for text, _ in labelled)
    y = np.zeros(x.shape, np.int64)
    for row, (number, start) in enumerate(origins):
        for kind, begin, end in labelled[number][1]:
            a, b = max(0, begin - start), min(_WINDOW, end - start)
            if a < b:
                y[row, a:b] = 2 * KINDS.index(kind) + 2
                if begin >= start:
                    y[row, a] -= 1
    tagger = CharTagger.create(2 * len(KINDS) + 1)
    if len(x):
        tagger.fit(x, y, epochs)
    return tagger


def tagged_spans(tagger: CharTagger, texts: list[str]) -> list[list[Span]]:
    """The tagger's spans of each text, after reconciling its overlapping windows."""
    x, origins = _windows(texts)
    found: list[list[Span]] = [[] for _ in texts]
    tags = np.concatenate([tagger.tag(x[k:k + _BATCH]) for k in range(0, len(x), _BATCH)] or [x])
    margin = np.minimum(np.arange(_WINDOW), np.arange(_WINDOW)[::-1]) + 1
    row = 0
    while row < len(origins):
        end = row
        number = origins[row][0]
        while end < len(origins) and origins[end][0] == number:
            end += 1
        active = [r for r in range(row, end) if tags[r].any()]
        votes: dict[int, tuple[int, int]] = {}
        near = {origins[r][1] + d for r in active for d in (-_STRIDE, 0, _STRIDE)}
        for r in (r for r in range(row, end) if origins[r][1] in near):
            for k, place in enumerate(range(origins[r][1], min(len(texts[number]), origins[r][1] + _WINDOW))):
                # a window that starts with the text has no edge there
                weight = int(margin[k]) if origins[r][1] else _WINDOW - k
                if weight > votes.get(place, (0, 0))[0]:
                    votes[place] = (weight, int(tags[r, k]))
        last = None
        for place in sorted(votes):
            tag = votes[place][1]
            kind = KINDS[(tag - 1) // 2] if tag else None
            if kind and last and last[0] == kind and last[2] == place and tag % 2 == 0:
                last[2] = place + 1
            else:
                if last:
                    found[number].append(tuple(last))
                last = [kind, place, place + 1] if kind else None
        if last:
            found[number].append(tuple(last))
        row = end
    return found


def _listed(spans: Iterable[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def all_spans(tagger: CharTagger, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """For each text its rule spans, and these with the tagger's that touch none of them."""
    rules = [rule_spans(text) for text in texts]
    unsure = [k for k, text in enumerate(texts) if _TRIGGER.search(text)]
    result = [(spans, spans) for spans in rules]
    for k, extra in zip(unsure, tagged_spans(tagger, [texts[k] for k in unsure])):
        known = sorted(rules[k], key=lambda s: s[1])
        starts, reach = [s[1] for s in known], list(accumulate((s[2] for s in known), max))
        before = [(s, bisect_left(starts, s[2])) for s in extra if s[2] - s[1] >= 6]
        new = [s for s, n in before if not n or reach[n - 1] <= s[1]]
        result[k] = (rules[k], sorted(rules[k] + new, key=lambda s: (KINDS.index(s[0]), s[1])))
    return result


def _training_texts(docs: DataFrame, rows: int) -> list[str]:
    """At most ``rows`` distinct passages that hold a digit or ``@``, the same ones on every run.

    Whole texts are cut into passages, and those with the smallest hashes are chosen by their
    hashes alone, so that only chosen passages travel to the driver, however many there are.
    """
    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PASSAGE}}}"), F.lit(0))
    able = docs.select(F.explode(cut).alias("text")).filter(F.col("text").rlike("[0-9@]")).select(
        F.xxhash64("text").alias("order"), "text")
    last = able.select("order").distinct().orderBy("order").limit(rows).agg(F.max("order")).first()[0]
    if last is None:
        return []
    return [row["text"] for row in sorted(able.filter(F.col("order") <= last).distinct().collect())]


def personal_data_report(docs: DataFrame, tagger: CharTagger | None = None,
                         sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per document with counts, a digest of the rule spans, and all spans.

    Positions count characters, ends are exclusive; null texts are empty.  Without a tagger,
    one is trained on the rule spans of at most ``sample_rows`` passages that hold a digit.
    Repeated rows are treated alike, and an empty table gives no rows.
    """
    if tagger is None:
        tagger = fit_tagger((text, rule_spans(text)) for text in _training_texts(docs, sample_rows))
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            found = all_spans(shared.value, texts)
            counts = [[sum(s[0] == kind for s in rules) for rules, _ in found] for kind in KINDS]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), *[pa.array(c, pa.int64()) for c in counts],
                pa.array([hashlib.sha256(_listed(rules).encode()).hexdigest() for rules, _ in found]),
                pa.array([_listed(spans) for _, spans in found])],
                ["doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
              "base_sha256 string, spans string")
