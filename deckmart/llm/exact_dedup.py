"""Exact de-duplication of texts with a two-pass Bloom filter.

The first pass sets bits for every text hash and remembers the bits that were set
twice.  The second pass tests every hash against those: a text whose bits were not all
set twice occurs once and passes straight through, and only the others are shuffled
and compared by their full SHA-256.  False positives cost a little shuffle and never
change the result.

The filter holds 8 bits per row up to ``FILTER_ROWS`` rows (32 MB).  Larger tables are
handled in slices of the hash space, each with a filter of its own, so that what is
broadcast stays bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from deckmart.llm.staging import BLANKS, staged, whole_text

FILTER_ROWS = 1 << 25
_PIECE = 1 << 14
_PROBES = 4


def text_key(text: Column) -> Column:
    """SHA-256 (lower-case hex) of the text without white space; null is empty."""
    return F.sha2(F.translate(whole_text(text), BLANKS, "").cast("binary"), 256)


def _probes(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
    """Bit positions of each hash, one array per probe."""
    value = hashes.astype(np.int64).view(np.uint64)
    step = (value >> np.uint64(32)) | np.uint64(1)
    return [((value + np.uint64(k) * step) & np.uint64(bits - 1)).astype(np.int64)
            for k in range(_PROBES)]


def _mark(once: np.ndarray, twice: np.ndarray, hashes: np.ndarray, bits: int) -> None:
    """Set the bits of these hashes; bits already set are also set in ``twice``."""
    for places in _probes(hashes, bits):
        places, counts = np.unique(places, return_counts=True)
        byte, bit = places >> 3, (1 << (places & 7)).astype(np.uint8)
        again = (counts > 1) | ((once[byte] & bit) != 0)
        np.bitwise_or.at(twice, byte[again], bit[again])
        np.bitwise_or.at(once, byte, bit)


def repeated_bits(hashes: DataFrame, bits: int) -> np.ndarray:
    """Bits that two or more rows of the single ``hash`` column set, over all partitions."""
    piece = min(_PIECE, bits // 8)

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            _mark(once, twice, batch["hash"].to_numpy(), bits)
        for k in range(0, len(once), piece):
            if once[k:k + piece].any():
                yield pd.DataFrame({"piece": [k // piece], "once": [once[k:k + piece].tobytes()],
                                    "twice": [twice[k:k + piece].tobytes()]})

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        once, twice = np.zeros(piece, np.uint8), np.zeros(piece, np.uint8)
        for one, two in zip(rows["once"], rows["twice"]):
            one = np.frombuffer(one, np.uint8)
            twice |= (once & one) | np.frombuffer(two, np.uint8)
            once |= one
        return pd.DataFrame({"piece": rows["piece"].iloc[:1], "twice": [twice.tobytes()]})

    merged = (hashes.mapInPandas(mark, "piece long, once binary, twice binary")
              .groupBy("piece").applyInPandas(merge, "piece long, twice binary"))
    result = np.zeros(bits // 8, np.uint8)
    for row in merged.toLocalIterator():
        result[row["piece"] * piece:(row["piece"] + 1) * piece] = np.frombuffer(row["twice"], np.uint8)
    return result


def repeat_test(hashes: DataFrame) -> Callable[[Column], Column]:
    """Build the filter over a ``hash`` column and return the test for one hash.

    The test is true for every hash that occurs twice or more, and for few others.
    """
    slices = max(1, -(-hashes.count() // FILTER_ROWS))
    bits = 1 << max(16, (8 * -(-hashes.count() // slices)).bit_length())

    def share(value: Column) -> Column:
        return F.pmod(F.shiftright(value, 8), F.lit(slices))

    filters = [
        hashes.sparkSession.sparkContext.broadcast(
            repeated_bits(hashes.filter(share(F.col("hash")) == k), bits))
        for k in range(slices)]

    def tester(found):
        @F.pandas_udf("boolean")
        def repeats(values: pd.Series) -> pd.Series:
            hit = np.ones(len(values), bool)
            for places in _probes(values.to_numpy(), bits):
                hit &= (found.value[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1
            return pd.Series(hit)
        return repeats

    def test(value: Column) -> Column:
        flag = tester(filters[0])(value)
        for k, found in enumerate(filters[1:], 1):
            flag = F.when(share(value) == k, tester(found)(value)).otherwise(flag)
        return flag

    return test


def copies_report(docs: DataFrame) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Texts are equal when they are identical without white space; null counts as empty.
    The row with the most characters stays, then the one with the smallest ``doc_id``.
    Rows that repeat a ``doc_id`` share its verdict.
    """
    keyed = staged(docs.select("doc_id", F.char_length(whole_text(F.col("text"))).alias("points"),
                               text_key(F.col("text")).alias("text_sha256")), "copies-keys")
    hashed = F.xxhash64("text_sha256")
    may_repeat = repeat_test(keyed.select(hashed.alias("hash")))
    flagged = staged(keyed.withColumn("maybe", may_repeat(hashed)), "copies-flags")
    alone = flagged.filter(~F.col("maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    rest = flagged.filter("maybe")
    best = rest.groupBy("text_sha256").agg(
        F.max(F.struct("points", (-F.col("doc_id")).alias("order"))).alias("best"),
        F.count("*").alias("group_size"))
    keep_id = -F.col("best.order")
    return alone.unionByName(rest.join(best, "text_sha256").select(
        "doc_id", keep_id.alias("keep_id"), "group_size",
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies, columns unchanged; one row stays per text."""
    keys = staged(docs.select(F.xxhash64(text_key(F.col("text"))).alias("hash")), "copies-hashes")
    rows = docs.select(F.struct("*").alias("row"), text_key(F.col("text")).alias("key"))
    rows = rows.withColumn("maybe", repeat_test(keys)(F.xxhash64("key")))
    rank = F.struct(F.char_length(whole_text(F.col("row.text"))), -F.col("row.doc_id"))
    best = rows.filter("maybe").groupBy("key").agg(F.max_by("row", rank).alias("row"))
    return rows.filter(~F.col("maybe")).select("row.*").unionByName(best.select("row.*"))
