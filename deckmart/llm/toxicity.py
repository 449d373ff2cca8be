"""Toxicity scores that see through disguised spelling.

A disguised word (``1d10t``, ``i d i o t``, ``idiooot``) is read as the output of a noisy
channel.  Each of its characters stands for one or more letters, repeated letters may be
dropped, and Viterbi decoding picks the most likely letters under a character language
model.  The restored words are then scored like plain ones, by word stems that labelled
documents show to be toxic.

The model is fitted on all labelled rows: Spark counts stems, letters and evidence, and only
these counts reach the driver.  Scoring reads every text whole.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from deckmart.llm import words
from deckmart.llm.exact_dedup import repeat_test
from deckmart.llm.staging import staged

THRESHOLD = 0.7

#: Letters that a digit or sign may stand for.
LEET = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
        "@": "a", "$": "s", "!": "i", "|": "il"}

#: Texts scored in one step; word tables take many times the memory of their text.
_SCORED_ROWS = 256

_STEM_LENGTHS = range(4, 10)
_LETTER = words.byte_set((97, 122), (128, 255))
_SIGN = words.byte_set(*[(ord(c), ord(c)) for c in LEET])


@dataclass
class LetterModel:
    """Log-probabilities of a letter after two others, backed off to shorter histories."""

    trigrams: dict = field(default_factory=dict)
    bigrams: dict = field(default_factory=dict)

    @classmethod
    def fit(cls, three: dict[str, int]) -> LetterModel:
        """From the number of times that each three letters follow one another."""
        two, one = Counter(), Counter()
        for letters, count in three.items():
            two[letters[:2]] += count
            one[letters[1:]] += count
        starts = Counter()
        for pair, count in one.items():
            starts[pair[0]] += count
        return cls({k: math.log(v / two[k[:2]]) for k, v in three.items()},
                   {k: math.log(v / starts[k[0]]) for k, v in one.items()})

    def cost(self, history: str, letter: str) -> float:
        found = self.trigrams.get(history + letter)
        if found is None:
            found = self.bigrams.get(history[1] + letter, -12.0) - 2.0
        return found

    def restore(self, noisy: str) -> str:
        """The most likely plain word behind a disguised one."""
        paths = {"^^": (0.0, "")}
        for k, sign in enumerate(noisy):
            options = LEET.get(sign, sign)
            repeated = k > 0 and noisy[k - 1] == sign
            following: dict[str, tuple[float, str]] = {}
            for history, (score, text) in paths.items():
                steps = [(score + self.cost(history, c), history[1] + c, text + c) for c in options]
                if repeated:
                    steps.append((score - 0.5, history, text))
                for total, state, grown in steps:
                    if state not in following or total > following[state][0]:
                        following[state] = (total, grown)
            paths = following
        return max((score + self.cost(history, "$"), text) for history, (score, text) in paths.items())[1]


@dataclass
class ToxicityModel:
    """Toxic stems with their evidence, the letter model, and the score's calibration."""

    stems: dict[str, float]
    letters: LetterModel
    offset: float
    slope: float

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.offset + self.slope * evidence)))


def _stems(found: Column) -> Column:
    """Beginnings of 4 to 9 letters; a shorter word is one stem, closed by a space."""
    def beginnings(length: int) -> Column:
        return F.transform(F.filter(found, lambda w: F.length(w) >= length),
                           lambda w: F.substring(w, 1, length))

    short = F.filter(found, lambda w: F.length(w).between(1, _STEM_LENGTHS[0] - 1))
    return F.array_distinct(F.concat(F.transform(short, lambda w: F.concat(w, F.lit(" "))),
                                     *map(beginnings, _STEM_LENGTHS)))


def _without_near_copies(labelled: DataFrame) -> DataFrame:
    """Leave out near copies, which would count one author's words many times.

    Near copies mostly agree in the long word with the smallest hash; other texts rarely do.
    """
    key = F.array_min(F.transform(F.filter("words", lambda w: F.length(w) >= 9), lambda w: F.xxhash64(w)))
    keyed = labelled.withColumn("key", key)
    place = F.row_number().over(Window.partitionBy("toxic", "key").orderBy("doc_id"))
    # a filter on the place alone lets every task drop copies before rows are moved
    first = keyed.filter("key is not null").withColumn("place", place).filter("place = 1").drop("place")
    return keyed.filter("key is null").unionByName(first)


def _toxic_stems(labelled: DataFrame) -> dict[str, float]:
    """Word beginnings that are in more toxic documents than chance allows.

    Chance is judged against all beginnings that are equally common, so that rare words
    need not be seen often.  The evidence is the log-odds of the label given the stem.  Of
    stems that contain one another, the one in most documents is kept.  All counting happens
    in Spark; only stems that pass reach the driver.
    """
    once = staged(_without_near_copies(labelled).select("toxic", "words"), "toxic-once")
    size = dict(once.groupBy("toxic").count().collect())
    if len(size) < 2:
        return {}
    counted = once.select("toxic", F.explode(_stems(F.col("words"))).alias("stem")).groupBy("stem").agg(
        F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good"))
    counted = staged(counted.withColumn("total", F.col("bad") + F.col("good")), "stem-counts")
    alike = counted.groupBy("total").agg(F.count("*").alias("alike"))
    by_chance = (F.log("alike") + F.col("good") * F.log("total")
                 + F.col("bad") * math.log(size[1] / (size[0] + size[1])))
    rows = (counted.filter("bad >= 3 and bad >= 6 * good").join(alike, "total")
            .filter(by_chance < math.log(0.02)).select("stem", "bad", "good").collect())
    kept: dict[str, float] = {}
    for stem, bad, good in sorted(rows, key=lambda r: (6 * r["good"] - r["bad"], -len(r["stem"]), r["stem"])):
        if not any(stem.startswith(k) or k.startswith(stem) for k in kept):
            kept[stem] = math.log((bad + 0.5) / size[1] / ((good + 0.5) / size[0]))
    return kept


def _trigrams(labelled: DataFrame) -> dict[str, int]:
    """How many words hold each three letters in a row, ends marked, once per document."""
    seen = labelled.select(F.explode("words").alias("word")).filter("word != ''").groupBy("word").count()
    padded = F.concat(F.lit("^^"), "word", F.lit("$"))
    parts = F.transform(F.sequence(F.lit(1), F.length("word") + 1), lambda k: F.substring(padded, k, F.lit(3)))
    return dict(seen.select("count", F.explode(parts).alias("part")).groupBy("part").agg(F.sum("count")).collect())


def _evidence(labelled: DataFrame, stems: dict[str, float]) -> np.ndarray:
    """Rows of (label, summed evidence, documents), the evidence to six places."""
    if not stems:
        return np.zeros((0, 3))
    weights = F.create_map(*[F.lit(x) for pair in stems.items() for x in pair])
    known = F.array_intersect(_stems(F.col("words")), F.array(*map(F.lit, stems)))
    total = F.round(F.aggregate(known, F.lit(0.0), lambda s, x: s + weights[x]), 6)
    rows = labelled.groupBy("toxic", total.alias("evidence")).count().sort("toxic", "evidence").collect()
    return np.array([tuple(row) for row in rows], float).reshape(-1, 3)


def possibly_labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with a row in ``labels``, and few others.

    A Bloom filter of the labels' ids tells them apart where they are read, so that the join
    with the labels does not move the texts of all documents.
    """
    key = F.xxhash64(F.col("doc_id").cast("string"))
    ids = labels.select(key.alias("hash"))
    # the test finds what occurs twice, so every id is given twice
    return docs.filter(repeat_test(ids.unionByName(ids))(key))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on every document with a label in (doc_id, toxic)."""
    labels = labels.filter("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = staged(labels, "toxic-labels")
    counts = dict(labels.groupBy("toxic").count().collect())
    plain = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    found = possibly_labelled(docs.select("doc_id", "text"), labels)
    labelled = staged(found.join(labels, "doc_id").select(
        "doc_id", "toxic", F.coalesce(plain, F.array().cast("array<string>")).alias("words")), "toxic-labelled")
    rate = counts.get(1, 0) / max(1, sum(counts.values()))
    stems = _toxic_stems(labelled)
    offset, slope = _calibrate(_evidence(labelled, stems), rate)
    return ToxicityModel(stems, LetterModel.fit(_trigrams(labelled)), offset, slope)


def _calibrate(evidence: np.ndarray, rate: float) -> tuple[float, float]:
    """Logistic regression of the label on the evidence, at the true rate of toxic rows."""
    rate = min(max(rate, 1e-3), 1 - 1e-3)
    y, x, count = evidence.T
    toxic = max(1.0, count @ y)
    clean = max(1.0, count @ (1 - y))
    weight = 1000 * count * np.where(y == 1, rate / toxic, (1 - rate) / clean)
    beta, design = np.array([math.log(rate / (1 - rate)), 1.0]), np.stack([np.ones(len(x)), x], 1)
    prior = np.diag([0.05, 0.05])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (weight * (y - p)) - prior @ (beta - [math.log(rate / (1 - rate)), 1.0])
        hessian = (design * (weight * p * (1 - p))[:, None]).T @ design + prior
        step = np.linalg.solve(hessian, gradient)
        beta = beta + np.clip(step, -1, 1)
    return float(beta[0]), float(max(beta[1], 0.0))


def _disguised(found: words.Words) -> np.ndarray:
    """Which words hold signs for letters, or a letter three times in a row."""
    data = found.data
    letter, sign = _LETTER[data], _SIGN[data]
    triple = np.zeros(len(data), bool)
    triple[:-2] = (data[:-2] == data[1:-1]) & (data[1:-1] == data[2:]) & letter[:-2]
    last = np.maximum.accumulate(np.where(letter, np.arange(len(data)), -1))[found.ends - 1] + 1
    last = np.maximum(last, found.starts)

    def count(flags: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(flags))
        return sums[last] - sums[found.starts]

    return (count(letter) >= 2) & ((count(sign) > 0) | (count(triple) > 0))


def _spelled_out(found: words.Words) -> list[tuple[int, str]]:
    """Runs of four or more single letters, each one byte apart, joined to one word."""
    single = (found.ends - found.starts == 1)
    near = np.zeros(len(single), bool)
    near[1:] = single[1:] & single[:-1] & (found.starts[1:] - found.starts[:-1] == 2) & (
        found.doc[1:] == found.doc[:-1])
    starts = np.flatnonzero(near & ~np.append(False, near[:-1])) - 1
    ends = np.flatnonzero(near & ~np.append(near[1:], False)) + 1
    return [(int(found.doc[a]), found.data[found.starts[a:b]].tobytes().decode("ascii", "ignore"))
            for a, b in zip(starts, ends) if b - a >= 4]


def _undoubled(data: np.ndarray, offsets: np.ndarray) -> words.Words:
    """The words of the text with every doubled letter written once."""
    keep = np.append(True, (data[1:] != data[:-1]) | ~_LETTER[data[1:]])[:len(data)]
    keep[offsets[:-1][offsets[:-1] < len(data)]] = True
    return words.find_words(data[keep], np.append(0, np.cumsum(keep))[offsets], _LETTER)


def _plain_letters(texts: pa.Array) -> pa.Array:
    """Lower case, with a space for each sign beyond ASCII that is no letter, as in fitting."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\p{L}]", " ")


_RUN = re.compile(r"(.)\1{2,}")


def evidence_scorer(model: ToxicityModel):
    """A function from an Arrow text column to the summed evidence of each text's stems."""
    stems = list(model.stems)
    weights = np.array([model.stems[s] for s in stems])
    by_length: dict[tuple[int, bool], list[tuple[int, int]]] = defaultdict(list)
    for k, stem in enumerate(stems):
        letters = stem.rstrip(" ")
        by_length[len(letters.encode()), letters != stem].append((words.hash_of(letters), k))
    tables = {}
    for kind, entries in by_length.items():
        entries.sort()
        tables[kind] = (np.array([h for h, _ in entries], np.uint64), np.array([k for _, k in entries]))
    numbers, lengths = {s: k for k, s in enumerate(stems)}, sorted({len(s) for s in stems})
    member = _LETTER | _SIGN

    @lru_cache(1 << 17)
    def hidden(noisy: str, anywhere: bool) -> tuple[int, ...]:
        plain = model.letters.restore(noisy) + " "
        return tuple({numbers[plain[a:a + n]] for a in range(len(plain) if anywhere else 1)
                      for n in lengths if plain[a:a + n] in numbers})

    def stems_at(found: words.Words) -> tuple[np.ndarray, np.ndarray]:
        """(word, stem) for all words that begin with a stem, or are a short one."""
        at, hits = [], []
        for (length, whole), (hashes, numbers_of) in tables.items():
            size = found.ends - found.starts
            fit = np.flatnonzero(size == length if whole else size >= length)
            starts = found.starts[fit]
            value = found.hashes(starts, starts + length)
            place = np.minimum(np.searchsorted(hashes, value), len(hashes) - 1)
            match = hashes[place] == value
            at.append(fit[match])
            hits.append(numbers_of[place[match]])
        return np.concatenate(at), np.concatenate(hits)

    def score(texts: pa.Array) -> np.ndarray:
        if not stems or not len(texts):
            return np.zeros(len(texts))
        return np.concatenate([score_some(texts[k:k + _SCORED_ROWS]) for k in range(0, len(texts), _SCORED_ROWS)])

    def score_some(texts: pa.Array) -> np.ndarray:
        evidence = np.zeros(len(texts))
        for row, data, offsets in words.slices(_plain_letters(texts)):
            plain, runs = (words.find_words(data, offsets, kind) for kind in (_LETTER, member))
            at, hit = stems_at(plain)
            docs, hits = [plain.doc[at]], [hit]
            doubled = np.setdiff1d(stems_at(_undoubled(data, offsets))[0], at)
            noisy = [(int(found.doc[k]), found.data[found.starts[k]:found.ends[k]].tobytes()
                      .decode("utf-8", "ignore"), False)
                     for found, chosen in ((plain, doubled), (runs, np.flatnonzero(_disguised(runs))))
                     for k in chosen]
            noisy += [(doc, text.lstrip("!$|@"), False) for doc, text, _ in noisy if text[0] in "!$|@"]
            noisy += [(doc, text, True) for doc, text in _spelled_out(runs)]
            for doc, text, anywhere in noisy:
                stem = hidden(_RUN.sub(r"\1\1\1", text).rstrip("!$|@"), anywhere)
                docs.append(np.full(len(stem), doc))
                hits.append(np.array(stem, int))
            pairs = np.unique(np.concatenate(docs).astype(np.int64) * len(stems) + np.concatenate(hits))
            np.add.at(evidence, row + pairs // len(stems), weights[pairs % len(stems)])
        return evidence

    return score


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Score from 0 to 1 of each whole text; null and empty texts score as without evidence."""
    scorers: list = []

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        if not scorers:
            scorers.append(evidence_scorer(model))
        return pa.array(model.score(scorers[0](texts.fill_null(""))))

    return scored(text)


def held_out(doc_id: Column) -> Column:
    """A fixed third of all documents, whose labels are never used for fitting."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document with its score and the decision at ``THRESHOLD``.

    Documents of the held-out third never take part in fitting.  A null ``doc_id`` counts
    as not held out; without any labels all documents score alike.
    """
    model = fit_toxicity(docs, labels.filter(~held_out(F.col("doc_id"))))
    return docs.select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        toxicity(model, F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below ``THRESHOLD``, columns unchanged."""
    model = fit_toxicity(docs, labels.filter(~held_out(F.col("doc_id"))))
    return docs.filter(toxicity(model, F.col("text")) < THRESHOLD)
