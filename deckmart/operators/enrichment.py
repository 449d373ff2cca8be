"""Commander enrichment from the API call log.

The enrichment loader asks 13 API methods about every commander, retrying a
failed call (HTTP error) up to three attempts in total.  Every attempt is
logged as one row of the call log, so the reply enrichment uses is a pure
function of the log: per (commander name, method), the first successful
attempt within the retry budget.

Everything here is one or two aggregations keyed by (name, method) or by
name.  The per-group state is bounded by the number of attempts, and the
aggregates are partial, so repeated deliveries and a commander with a very
large reply are handled without moving whole groups through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deckmart.functions import json_array_text, stable_id
from deckmart.operators.catalog import is_commander
from deckmart.schemas import API_METHODS, ENRICHED_COLUMNS, LIST_ELEMENT_TEXT, LIST_METHODS

MAX_ATTEMPTS = 3
OK_STATUS = 200
FAILFAST = {"mode": "FAILFAST"}
REPLY_SECTIONS = T.MapType(T.StringType(), T.StringType())
SECTION_ITEMS = T.ArrayType(LIST_ELEMENT_TEXT)


def distinct_calls(api_calls: DataFrame) -> DataFrame:
    """The call log with repeated deliveries removed.

    Rows sharing a ``call_id`` are copies, so ``distinct`` over the selected
    columns removes exactly the repeats; it plans as a hash aggregate with a
    map-side step, so a delivery repeated many times is reduced before the
    shuffle.
    """
    return api_calls.distinct()


def _order_key(prefix: str = "") -> Column:
    return F.struct(F.col(prefix + "attempt").alias("attempt"),
                    F.col(prefix + "requested_at").alias("requested_at"),
                    F.col(prefix + "call_id").alias("call_id"))


def call_outcomes(calls: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Reduce call rows to one outcome per (name, method); repeated deliveries change nothing.

    Rows of a group are ordered by attempt, request time and call id.  The
    chosen reply is the first ``200`` within ``max_attempts`` attempts; rows
    after it are ignored and every earlier row counts as a failed attempt.
    """
    ok = (F.col("http_status") == OK_STATUS) & (F.col("attempt") <= max_attempts)
    tried = F.struct(F.col("attempt"), F.col("requested_at"), F.col("call_id"),
                     F.col("http_status"))
    grouped = calls.groupBy("card_name", "method").agg(
        F.min(F.when(ok, F.struct(F.col("attempt"), F.col("requested_at"), F.col("call_id"),
                                  F.col("body")))).alias("win"),
        F.collect_set(tried).alias("tries"),
        F.max("attempt").alias("max_attempt"))
    return finish_outcomes(grouped, max_attempts)


def finish_outcomes(grouped: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Turn (win, tries, max_attempt) per group into the published outcome columns."""
    win_key = F.struct(F.col("win.attempt"), F.col("win.requested_at"), F.col("win.call_id"))
    earlier = F.filter(
        "tries",
        lambda t: F.col("win").isNull()
        | (F.struct(t["attempt"], t["requested_at"], t["call_id"]) < win_key))
    return grouped.select(
        "card_name", "method",
        F.when(F.col("win").isNotNull(), F.col("win.attempt"))
        .otherwise(F.least(F.col("max_attempt"), F.lit(max_attempts)))
        .cast("int").alias("attempts_used"),
        F.col("win").isNotNull().alias("succeeded"),
        F.col("win.body").alias("body"),
        F.transform(F.array_sort(earlier), lambda t: t["http_status"])
        .cast("array<int>").alias("failed_statuses"))


def enrich_with_retry(api_calls: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """The reply enrichment uses per (commander name, API method)."""
    return call_outcomes(api_calls, max_attempts)


def catalog_commanders(cat: DataFrame) -> DataFrame:
    """Commander rows of the catalog, selected before any reply is looked up."""
    return cat.where(is_commander()).select("oracle_id", "scryfall_id", "name", "edhrec_rank")


def failed_enrichments(cat: DataFrame, api_calls: DataFrame,
                       outcomes: DataFrame | None = None) -> DataFrame:
    """Commander/method pairs without a usable reply: ``exhausted`` or ``not_called``.

    The 13 methods are attached to every commander name with a literal
    ``explode`` (a fixed 13-fold expansion, not a join).
    """
    outcomes = outcomes if outcomes is not None else enrich_with_retry(api_calls)
    names = catalog_commanders(cat).select(F.col("name").alias("card_name")).distinct()
    pairs = names.select("card_name",
                         F.explode(F.array(*[F.lit(m) for m in API_METHODS])).alias("method"))
    return (pairs.join(outcomes.select("card_name", "method", "succeeded", "attempts_used"),
                       ["card_name", "method"], "left")
            .where(F.col("succeeded").isNull() | ~F.col("succeeded"))
            .select("card_name", "method",
                    F.when(F.col("succeeded").isNull(), F.lit("not_called"))
                    .otherwise(F.lit("exhausted")).alias("reason"),
                    F.coalesce(F.col("attempts_used"), F.lit(0)).cast("int").alias("attempts")))


def enrich_rows(cat: DataFrame, api_calls: DataFrame,
                outcomes: DataFrame | None = None) -> DataFrame:
    """Every catalog commander with the 13 chosen replies as text columns."""
    outcomes = outcomes if outcomes is not None else enrich_with_retry(api_calls)
    return with_replies(catalog_commanders(cat), outcomes)


def with_replies(cmd: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Commander rows, all their columns kept, with the 13 chosen replies.

    Replies are looked up only for commander names (a semi-join before the
    pivot) and pivoted with 13 conditional aggregates in one pass.  If any
    commander lacks a successful reply for any method, evaluating the result
    fails: the filter raises instead of silently emitting a partial row.  Whether there is a
    reply is kept apart from its text, so callers that drop the texts never move them.
    """
    names = cmd.select(F.col("name").alias("card_name")).distinct()
    replies = (outcomes.where(F.col("succeeded"))
               .join(names, "card_name", "left_semi")
               .groupBy("card_name")
               .agg(*[F.max(F.when(F.col("method") == m, value)).alias(name + col)
                      for m, col in zip(API_METHODS, ENRICHED_COLUMNS)
                      for name, value in (("_ok_", F.lit(True)), ("", F.col("body")))]))
    joined = cmd.join(replies, cmd["name"] == replies["card_name"], "left")
    complete = F.lit(True)
    for col in ENRICHED_COLUMNS:
        complete = complete & F.col(f"_ok_{col}").isNotNull()
    guard = F.when(complete, F.lit(True)).otherwise(F.raise_error(F.concat(
        F.lit("enrichment incomplete: no successful reply for every method of commander "),
        F.coalesce(F.col("name"), F.lit("<null>")))))
    return (joined.where(guard)
            .select(*cmd.columns, *ENRICHED_COLUMNS))


def whole_number(text: Column) -> Column:
    """A count given as JSON text (``12``, ``"12"`` or ``12.0``) as bigint; else null."""
    as_double = text.try_cast("double")
    return F.coalesce(text.try_cast("bigint"),
                      F.when(as_double == F.floor(as_double), as_double.try_cast("bigint")))


def list_replies(outcomes: DataFrame) -> DataFrame:
    """The chosen replies that hold card lists, with the columns that child rows come from."""
    return (outcomes.where(F.col("succeeded") & F.col("method").isin(LIST_METHODS))
            .select("card_name", "method", "succeeded", "body"))


def unnest_children(outcomes: DataFrame) -> DataFrame:
    """One row per element of each section of each chosen list reply.

    Replies are parsed with a declared map-of-arrays schema in ``FAILFAST``
    mode, so a reply that is not a JSON object (an empty text included), or a
    section that is not an array, fails the job; a null reply has no elements.  Numbers quoted
    as text are read as numbers.  ``row_id`` is a hash of the child key.
    """
    # Decode in two steps - header to raw section text, then each section as
    # an array of elements - so the optimizer's pruning of unused JSON fields
    # never has to rewrite a map-of-structs schema.
    body = F.when(F.col("body").isNull() | F.col("body").rlike(r"^\s*\{"), F.col("body")).otherwise(F.raise_error(
        F.concat(F.lit("reply is not a JSON object: "), "card_name", F.lit(" "), "method")))
    replies = (list_replies(outcomes)
               .select("card_name",
                       F.regexp_replace("method", "^get_", "").alias("list_field"),
                       F.from_json(body, REPLY_SECTIONS, FAILFAST).alias("reply")))
    sections = replies.select("card_name", "list_field",
                              F.explode("reply").alias("section_header", "section"))
    section = F.when(F.col("section").isNull() | F.col("section").rlike(r"^\s*\["), F.col("section")
                     ).otherwise(F.raise_error(F.concat(
                         F.lit("section is not a JSON array: "), "card_name", F.lit(" "), "section_header")))
    rows = sections.select("card_name", "list_field", "section_header",
                           F.posexplode(F.from_json(section, SECTION_ITEMS, FAILFAST))
                           .alias("list_idx", "e"))
    return rows.select(
        "card_name", "list_field", "section_header",
        F.col("list_idx").cast("bigint").alias("list_idx"),
        F.col("e.name").alias("name"), F.col("e.sanitized").alias("sanitized"),
        whole_number(F.col("e.num_decks")).alias("num_decks"),
        whole_number(F.col("e.potential_decks")).alias("potential_decks"),
        F.col("e.synergy").try_cast("double").alias("synergy"),
        F.col("e.cmc").try_cast("double").alias("cmc"),
        F.col("e.type_line").alias("type_line"),
        stable_id(F.lit("child"), "card_name", "list_field", "section_header", "list_idx")
        .alias("row_id"))


def root_row_id(key: Column | str) -> Column:
    """Row id of a root (commander) row, a hash of its ``scryfall_id``."""
    return stable_id(F.lit("root"), key)


def parent_ids_by_name(roots: DataFrame) -> DataFrame:
    """``(card_name, parent_id)``: the root row each commander name's children hang from.

    One row per name - the root with the lowest ``scryfall_id`` - so joining
    children to it never fans out.
    """
    return (roots.where(F.col("name").isNotNull()).groupBy("name")
            .agg(F.min("scryfall_id").alias("_parent_key"))
            .select(F.col("name").alias("card_name"),
                    root_row_id("_parent_key").alias("parent_id")))


def children_of_roots(children: DataFrame, roots: DataFrame) -> DataFrame:
    """A copy of every child row for each root row with its commander's name.

    Root rows that share a name each own the whole reply; replies for names without
    a root row are left out.  Row ids come from the root and the child key.
    """
    parents = roots.select(F.col("name").alias("card_name"), root_row_id("scryfall_id").alias("parent_id"))
    return children.join(parents, "card_name").withColumn("row_id", stable_id("parent_id", "row_id"))


def with_parent_ids(children: DataFrame, roots: DataFrame) -> DataFrame:
    """Children with the row id of their root row (null when no root has the name)."""
    return children.join(parent_ids_by_name(roots), "card_name", "left")


def stable_row_ids(roots: DataFrame, children: DataFrame) -> DataFrame:
    """Ids for root and child rows that depend only on their keys.

    A child's parent is the root row with its commander name and the lowest
    ``scryfall_id`` (one per name, found by an aggregate, not a window), so
    every child of a name links to the same root however the frames were
    built or partitioned.
    """
    root_rows = roots.select(F.lit("root").alias("kind"),
                             F.col("scryfall_id").alias("row_key"),
                             root_row_id("scryfall_id").alias("row_id"),
                             F.lit(None).cast("string").alias("parent_id"))
    child_rows = (with_parent_ids(children, roots)
                  .select(F.lit("child").alias("kind"),
                          json_array_text("card_name", "list_field", "section_header",
                                          "list_idx").alias("row_key"),
                          "row_id", "parent_id"))
    return root_rows.unionByName(child_rows)


def call_log_report(api_calls: DataFrame) -> DataFrame:
    """Per API method: attempts, failures, retried and answered commanders, status counts."""
    calls = distinct_calls(api_calls.select("call_id", "card_name", "method", "attempt",
                                            "http_status"))
    per_name = (calls.groupBy("method", "card_name")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.count(F.when(F.col("http_status") != OK_STATUS, F.lit(1))).alias("f"),
                     F.max((F.col("attempt") > 1).cast("int")).alias("retried"),
                     F.max((F.col("http_status") == OK_STATUS).cast("int")).alias("answered")))
    per_method = (per_name.groupBy("method")
                  .agg(F.sum("n").alias("attempts"), F.sum("f").alias("failed"),
                       F.count(F.when((F.col("retried") == 1) & F.col("card_name").isNotNull(),
                                      F.lit(1))).alias("retried_calls"),
                       F.count(F.when((F.col("answered") == 1) & F.col("card_name").isNotNull(),
                                      F.lit(1))).alias("answered")))
    statuses = (calls.groupBy("method", "http_status").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("method")
                .agg(F.map_from_entries(F.collect_list(F.struct("http_status", "n")))
                     .alias("by_status")))
    return (per_method.join(statuses, "method", "left")
            .select("method", F.col("attempts").cast("bigint").alias("attempts"),
                    F.col("failed").cast("bigint").alias("failed"),
                    F.col("retried_calls").cast("bigint").alias("retried_calls"),
                    F.col("answered").cast("bigint").alias("answered"),
                    F.col("by_status").cast("map<int,bigint>").alias("by_status")))
