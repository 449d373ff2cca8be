"""Benchmark items in blocks small enough to send to every task."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, functions as F

#: Bytes of item text that one pass over the documents carries.
BLOCK_BYTES = 32 << 20


def item_blocks(items: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[dict[str | None, list[str]]]:
    """The texts of every ``item_id`` (as a string), a bounded part of the items at a time.

    Their size is counted first; more text than one block holds is dealt out by hashed id.
    Items without text are left out.  Rows that share an id are one item.
    """
    rows = items.select(F.col("item_id").cast("string").alias("item_id"), "text").filter("text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // block_bytes) or 1
    for number in range(count):
        block: dict[str | None, list[str]] = {}
        for row in rows.filter(F.pmod(F.xxhash64("item_id"), F.lit(count)) == number).collect():
            block.setdefault(row["item_id"], []).append(row["text"])
        yield block
