"""Divide a corpus into shards of equal bytes with a k-d tree over its metadata.

The tree splits the widest metadata dimension at its weighted median, level by level,
until every leaf holds one shard's worth of bytes.  Neighbouring documents (same source,
language, length) thus land in the same shard.  Medians are exact: each is found by
descending through histograms of an order key, so no node is ever sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from deckmart.llm.staging import staged, whole_text

#: Bits of the order key below each histogram step; a step has at most 2**14 bins.
_STEPS = (48, 34, 20, 6, 0)
_SLOT_BIN_ROWS = 20_000


def with_places(rows: DataFrame, name: str, place: str) -> DataFrame:
    """Add where each row's value of ``name`` lies: the bytes of all values before it and half its own.

    Whole values count, null comes first.  The distinct values are summed up before they are
    put in order, in ranges, so that neither a frequent value nor many values fill one task.
    """
    ranged = staged(rows.groupBy(F.col(name).alias("value")).agg(F.sum("size").alias("bytes"))
                    .repartitionByRange("value").withColumn("range", F.spark_partition_id()), "shard-values")
    until = F.sum("bytes").over(Window.partitionBy("range").orderBy("value"))
    ranges = ranged.groupBy("range").agg(F.sum("bytes").alias("total")).select(
        "range", (F.sum("total").over(Window.partitionBy().orderBy("range")) - F.col("total")).alias("before"))
    places = ranged.withColumn("until", until).join(ranges, "range").select(
        "value", (F.col("before") + F.col("until") - F.col("bytes") / 2).alias(place))
    return rows.join(places, F.col(name).eqNullSafe(F.col("value")), "left").drop("value")


def _points(rows: DataFrame, dims: list[str], shards: int, whole_below: float) -> DataFrame:
    """Rows with one order key per dimension; equal texts share their keys.

    Groups of equal texts heavier than ``whole_below`` of a shard are divided, as no
    balanced sharding could keep them whole.
    """
    totals = rows.agg(F.sum("size"), *[F.min(d) for d in dims], *[F.max(d) for d in dims]).first()
    total, low, high = totals[0] or 0, totals[1:1 + len(dims)], totals[1 + len(dims):]
    groups = rows.groupBy("text_hash").agg(F.sum("size").alias("weight"),
                                           *[F.min(d).alias(f"least_{d}") for d in dims])
    joined = rows.drop(*dims).join(groups, "text_hash")
    divided = F.col("weight") > total / shards * whole_below
    tie = F.when(divided, F.xxhash64("text_hash", "doc_id")).otherwise(F.xxhash64("text_hash"))
    keys = []
    for name, least, most in zip(dims, low, high):
        span = (most - least) if total and most > least else 1.0
        place = F.round((F.col(f"least_{name}") - F.lit(least or 0.0)) / F.lit(span) * (1 << 29))
        keys.append(F.shiftleft(place.cast("long"), 32).bitwiseOR(
            F.shiftrightunsigned(tie, 32)).alias(f"key_{name}"))
    return staged(joined.select("doc_id", "size", "text_crc32", *keys), "shard-points")


def _per_node(values: list) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), F.col("node") + 1)


def _cuts(points: DataFrame, goals: list[float]) -> list[int]:
    """For each node, the order key up to which its bytes come nearest to the goal."""
    cuts, before, above = [0] * len(goals), [0.0] * len(goals), 62
    for shift in _STEPS:
        inside = points.filter(F.shiftright("chosen", above) == _per_node(cuts))
        upto = F.sum("bytes").over(Window.partitionBy("node").orderBy("bin"))
        found = (inside.groupBy("node", F.shiftright("chosen", shift).alias("bin"))
                 .agg(F.sum("size").alias("bytes"))
                 .withColumn("upto", upto + _per_node(before))
                 .filter(F.col("upto") >= _per_node(goals))
                 .groupBy("node").agg(F.min(F.struct("bin", "upto", "bytes")).alias("at")).collect())
        for row in found:
            node, at = row["node"], row["at"]
            cuts[node], before[node] = at["bin"], float(at["upto"] - at["bytes"])
            if shift == 0 and goals[node] - before[node] < at["upto"] - goals[node]:
                cuts[node] -= 1
        above = shift
    return cuts


def kd_shards(points: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` by splitting every node at a weighted median of its widest key."""
    keys = [c for c in points.columns if c.startswith("key_")]
    points, leaves, first = points.withColumn("node", F.lit(0)), [shards], [0]
    while max(leaves) > 1:
        spans = {r["node"]: r for r in points.groupBy("node").agg(
            F.sum("size").cast("double").alias("bytes"),
            *[(F.shiftright(F.max(k), 32) - F.shiftright(F.min(k), 32)).alias(k) for k in keys]).collect()}
        widest, goals = [], []
        for node, count in enumerate(leaves):
            row = spans.get(node)
            widest.append(1 + max(range(len(keys)), key=lambda i: row[keys[i]]) if row else 1)
            goals.append(row["bytes"] * (count // 2) / count if row else 0.0)
        points = points.withColumn("chosen", F.element_at(F.array(*keys), _per_node(widest)))
        cuts = _cuts(points, goals)
        left = F.col("chosen") <= _per_node(cuts)
        children, starts, to_left, to_right = [], [], [], []
        for count, start in zip(leaves, first):
            parts = [(count // 2, start), (count - count // 2, start + count // 2)]
            parts = [p for p in parts if p[0]]
            to_left.append(len(children))
            to_right.append(len(children) + len(parts) - 1)
            children += [p[0] for p in parts]
            starts += [p[1] for p in parts]
        points = points.withColumn("node", F.when(left, _per_node(to_left)).otherwise(
            _per_node(to_right))).drop("chosen")
        leaves, first = children, starts
    return points.withColumn("shard", _per_node(first)).drop("node")


def with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in many small ordered bins."""
    bins = max(1, rows.count() // _SLOT_BIN_ROWS)
    rows = rows.withColumn("bin", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(bins)))
    counts = rows.groupBy("shard", "bin").agg(F.count("*").alias("rows"))
    starts = counts.select("shard", "bin", (F.sum("rows").over(
        Window.partitionBy("shard").orderBy("bin")) - F.col("rows")).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "bin").orderBy("doc_id", "text_crc32", "size"))
    return (rows.withColumn("place", place).join(starts, ["shard", "bin"])
            .withColumn("slot", F.col("start") + F.col("place") - 1).drop("bin", "place", "start"))


def shard_report(docs: DataFrame, shards: int = 8, whole_below: float = 0.1) -> DataFrame:
    """One row per document with its shard and its place in the shard.

    The size is the text's UTF-8 bytes plus 1 (null text: 1).  Equal texts share a shard
    unless together they weigh more than ``whole_below`` of one, as shards could not be equal
    otherwise.  Null metadata comes before all values.  An empty table gives no rows.
    """
    text = whole_text(F.col("text"))
    rows = staged(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
        F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"),
        F.log1p(F.char_length(text)).alias("length")), "shard-rows")
    rows = with_places(with_places(rows, "source", "source_place"), "lang", "lang_place").drop("source", "lang")
    points = _points(staged(rows, "shard-places"), ["source_place", "lang_place", "length"], shards, whole_below)
    placed = with_slots(staged(kd_shards(points, shards), "shard-placed"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))
