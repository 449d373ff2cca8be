"""Mix sources to target weights with capped water-filling.

Every source gets a share of the word budget in proportion to its weight, but never
more than ``max_epochs`` times its own words.  What a clamped source cannot take is
shared again among the others by weight until no source is above its cap.  Within a
source, every document is taken a whole number of times, and a seeded draw picks the
documents that are taken once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from deckmart.llm.staging import staged, whole_text

_EDGE_BITS = 52  # a draw's leading 12 bits name its bin


def word_count(text: Column) -> Column:
    """Number of runs of non-blank characters; 0 for null."""
    return F.regexp_count(whole_text(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def rotating_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating, over sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.select("source").distinct().select(
        "source", ((place - 1) % cycle + 1).cast("double").alias("weight"))


def _water_level(sources: DataFrame, budget: float) -> float | None:
    """Words per unit of weight once every clamped source holds exactly its cap."""
    level, open_weight = None, None
    while True:
        clamped = F.lit(False) if level is None else F.col("cap") <= F.col("weight") * level
        row = sources.agg(F.sum(F.when(clamped, F.col("cap")).otherwise(0.0)).alias("held"),
                          F.sum(F.when(clamped, 0.0).otherwise(F.col("weight"))).alias("open")).first()
        if not row["open"] or row["open"] == open_weight:
            return level
        open_weight = row["open"]
        level = max(budget - row["held"], 0.0) / open_weight


def source_targets(sizes: DataFrame, weights: DataFrame, max_epochs: int = 3,
                   budget: float | None = None) -> DataFrame:
    """Word target of every source.

    ``sizes`` has (source, words) with one row per source, ``weights`` (source, weight).
    The budget is all words unless given.  A source without a positive weight gets
    nothing; when all caps together are below the budget, every source gets its cap.
    """
    table = staged(
        sizes.join(weights.withColumnRenamed("source", "_named"),
                   F.col("source").eqNullSafe(F.col("_named")), "left")
        .select("source", F.col("words").alias("source_size"),
                F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
        .withColumn("cap", F.when(F.col("weight") > 0, F.col("source_size") * float(max_epochs))
                    .otherwise(0.0)), "mix-sources")
    if budget is None:
        budget = float(table.agg(F.sum("source_size")).first()[0] or 0)
    level = _water_level(table, budget)
    share = F.lit(0.0) if level is None else F.least("cap", F.col("weight") * level)
    return table.select("source", "source_size", share.alias("target"))


def _draw(seed: int, doc_id: str, text: str) -> Column:
    return F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))


def _repetition_rule(drawn: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole repetitions, and the highest draw that is taken once more.

    Draws are binned first, so that only the one bin in which a source's target falls
    is ever ordered row by row, however large the source is.
    """
    binned = drawn.groupBy("source", F.shiftright("draw", _EDGE_BITS).alias("bin")).agg(
        F.sum("size").alias("words"))
    rule = targets.withColumn("whole", F.when(F.col("source_size") > 0, F.floor(
        F.col("target") / F.col("source_size"))).otherwise(0).cast("long"))
    rule = rule.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    order = Window.partitionBy("source").orderBy("bin")
    edges = (
        binned.withColumn("upto", F.sum("words").over(order)).alias("b")
        .join(rule.alias("r"), F.expr("b.source <=> r.source"))
        .filter("rest > 0 and upto > rest and upto - words <= rest")
        .select("r.source", "bin", (F.col("rest") - F.col("upto") + F.col("words")).alias("left")))
    edges = staged(edges, "mix-edges")
    near = (
        drawn.withColumn("bin", F.shiftright("draw", _EDGE_BITS)).alias("d")
        .join(edges.alias("e"), F.expr("d.source <=> e.source and d.bin = e.bin"))
        .groupBy("e.source", "e.left", "draw").agg(F.sum("size").alias("words"))
        .withColumn("upto", F.sum("words").over(Window.partitionBy("source").orderBy("draw")))
        .filter(F.col("upto") - F.col("words") / 2 <= F.col("left"))
        .groupBy("source").agg(F.max("draw").alias("last")))
    # the draws of all lower bins are taken once more, and in the bin itself those up to ``last``
    cuts = edges.alias("e").join(near.alias("n"), F.expr("e.source <=> n.source"), "left").select(
        F.col("e.source").alias("source"), "last",
        F.shiftleft(F.col("bin").cast("long"), _EDGE_BITS).alias("edge"))
    return staged(
        rule.alias("r").join(cuts.alias("c"), F.expr("r.source <=> c.source"), "left")
        .select("r.source", "source_size", "target", "whole", "edge", "last"), "mix-rule")


def _repetitions() -> Column:
    once_more = F.coalesce(F.col("draw") < F.col("edge"), F.lit(False)) | F.coalesce(
        F.col("draw") <= F.col("last"), F.lit(False))
    return F.col("whole") + once_more.cast("long")


def mix_report(docs: DataFrame, weights: DataFrame | None = None, max_epochs: int = 3,
               seed: int = 17) -> DataFrame:
    """One row per document with its size, its source's target and the words taken.

    Null texts have no words; a null source is a source of its own; repeated rows share
    one draw; an empty table gives no rows.  Other columns of ``docs`` are ignored.
    """
    drawn = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               _draw(seed, "doc_id", "text").alias("draw")), "mix-draws")
    sizes = drawn.groupBy("source").agg(F.sum("size").alias("words"))
    weights = rotating_weights(sizes) if weights is None else weights
    rule = _repetition_rule(drawn, source_targets(sizes, weights, max_epochs))
    return drawn.alias("d").join(rule.alias("r"), F.expr("d.source <=> r.source")).select(
        "d.doc_id", "d.size", "r.source_size", "r.target",
        (_repetitions() * F.col("size")).alias("taken"), _repetitions().alias("repetitions"),
        "d.source")


def mix_documents(docs: DataFrame, weights: DataFrame | None = None, max_epochs: int = 3,
                  seed: int = 17) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, columns unchanged.

    Documents without words are left out where their source is taken less than once; see
    ``mix_report`` for nulls, repeated rows and empty tables.
    """
    drawn = staged(docs.select("source", word_count(F.col("text")).alias("size"),
                               _draw(seed, "doc_id", "text").alias("draw")), "mix-draws")
    sizes = drawn.groupBy("source").agg(F.sum("size").alias("words"))
    weights = rotating_weights(sizes) if weights is None else weights
    rule = _repetition_rule(drawn, source_targets(sizes, weights, max_epochs))
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("of"),
                       _draw(seed, "doc_id", "text").alias("draw"))
    return (rows.join(rule, F.col("of").eqNullSafe(F.col("source")))
            .filter(_repetitions() > 0)
            .select("row", F.explode(F.sequence(F.lit(1).cast("long"), _repetitions())).alias("copy"))
            .select("row.*"))
