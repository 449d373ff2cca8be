"""The card catalog: raw bulk rows to the Commander-legal paper catalog.

The loader keeps one row per distinct bulk row whose Commander legality is
exactly ``legal`` and whose ``games`` contain ``paper``; it keeps 36 fields
(``id`` stored as ``scryfall_id``) plus ``card_details`` for commander
selection.  The filters are plain column predicates, so they are evaluated
right after the Parquet scan and before the de-duplicating shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmart.schemas import CATALOG_FIELDS, STG_ORACLE_CARDS


def is_commander_legal(legalities: str = "legalities") -> Column:
    """``legalities['commander']`` is exactly ``legal``; a null map or missing key is false."""
    return F.coalesce(F.col(legalities).getItem("commander") == F.lit("legal"), F.lit(False))


def is_paper(games: str = "games") -> Column:
    """``games`` holds the element ``paper`` exactly; null or empty games are false."""
    return F.coalesce(F.array_contains(F.col(games), F.lit("paper")), F.lit(False))


def is_commander(details: str = "card_details") -> Column:
    """``card_details.commander`` is true; false, null or a null struct are false."""
    return F.coalesce(F.col(details).getField("commander"), F.lit(False))


def distinct_bulk_rows(bulk: DataFrame) -> DataFrame:
    """One row per distinct bulk row.

    Bulk rows that share a print ``id`` are exact copies, so de-duplicating on
    ``id`` alone is exact and avoids hashing wide rows (map and long text
    columns) in the shuffle.
    """
    return bulk.dropDuplicates(["id"])


def project_cards(bulk: DataFrame) -> DataFrame:
    """The 36 catalog fields, ``id`` renamed ``scryfall_id``; no filtering."""
    return bulk.select(*[F.col(c).alias("scryfall_id") if c == "id" else F.col(c)
                         for c in CATALOG_FIELDS])


def filter_legal(bulk: DataFrame) -> DataFrame:
    """Raw rows that are legal in Commander, repeats kept."""
    return bulk.where(is_commander_legal()).select("id", "oracle_id", "name")


def filter_paper(bulk: DataFrame) -> DataFrame:
    """Raw rows available in paper, repeats kept."""
    return bulk.where(is_paper()).select("id", "oracle_id", "name")


def catalog_rows(bulk: DataFrame) -> DataFrame:
    """Catalog rows before de-duplication: legal, paper, 36 fields plus ``card_details``.

    Consumers that are insensitive to exact repeats (a ``min`` per name, a
    ``distinct`` of commander groups) read this directly and skip the
    de-duplicating shuffle of the whole catalog.
    """
    kept = bulk.where(is_commander_legal() & is_paper())
    return kept.select(*[F.col(c).alias("scryfall_id") if c == "id" else F.col(c)
                         for c in CATALOG_FIELDS], "card_details")


def catalog(bulk: DataFrame, *columns: str) -> DataFrame:
    """The catalog table: legal, paper, distinct rows; 36 fields plus ``card_details``.

    With ``columns``, only these and the print id are read and shuffled; as rows that
    share a print id are copies, the number of rows stays the same.

    Exact repeats are removed with ``distinct`` on the kept columns (no map
    or array column remains after the filters), which plans as a hash
    aggregate with a map-side step; ``dropDuplicates`` on the print id would
    carry every column through a sort-based ``first`` aggregate instead.
    """
    rows = catalog_rows(bulk)
    if columns:
        rows = rows.select("scryfall_id", *[c for c in columns if c != "scryfall_id"])
    return rows.distinct()


#: Catalog columns behind the staging view.
STG_SOURCE_COLUMNS = tuple("set" if c == "set_code" else c for c in STG_ORACLE_CARDS)

#: Catalog columns that commander selection and enrichment read.
COMMANDER_COLUMNS = ("oracle_id", "name", "edhrec_rank", "card_details")


def filter_commanders(cat: DataFrame) -> DataFrame:
    """Catalog cards that may lead a deck."""
    return cat.where(is_commander()).select("oracle_id", "scryfall_id", "name")


def stg_oracle_cards(cat: DataFrame) -> DataFrame:
    """Staging view of the catalog: 17 columns, ``set`` renamed ``set_code``."""
    return cat.select(*[F.col("set").alias("set_code") if c == "set_code" else F.col(c)
                        for c in STG_ORACLE_CARDS])


def validate_bulk_cards(bulk: DataFrame) -> DataFrame:
    """Distinct raw rows the loader cannot judge, with the failed checks in order.

    ``legalities_null``: no legality map; ``games_null``: legal but no games
    list; ``oracle_id_null``: no card key.  Rows passing every check are left
    out; the catalog itself is not affected.
    """
    legal = F.coalesce(F.col("legalities").getItem("commander") == "legal", F.lit(False))
    checks = F.array(
        F.when(F.col("legalities").isNull(), F.lit("legalities_null")),
        F.when(F.col("games").isNull() & legal, F.lit("games_null")),
        F.when(F.col("oracle_id").isNull(), F.lit("oracle_id_null")),
    )
    return (distinct_bulk_rows(bulk.select("id", "oracle_id", "name", "legalities", "games"))
            .select("id", "oracle_id", "name",
                    F.filter(checks, lambda r: r.isNotNull()).alias("reasons"))
            .where(F.size("reasons") > 0))


def repeated_bulk_rows(bulk: DataFrame) -> DataFrame:
    """Raw rows delivered more than once, with their number of copies.

    Rows sharing an ``id`` are copies of each other, so counting per ``id``
    counts copies of one whole row; the aggregate is partial (map-side), so a
    heavily repeated row costs one shuffled record per input partition.
    """
    return (bulk.groupBy("id")
            .agg(F.min("oracle_id").alias("oracle_id"), F.min("name").alias("name"),
                 F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("id", "oracle_id", "name", "copies"))


def catalog_key_check(cat: DataFrame) -> DataFrame:
    """Catalog keys that are null or held by several rows (nulls form one group)."""
    return primary_key_check(cat, ["oracle_id"])


def catalog_name_collisions(cat: DataFrame) -> DataFrame:
    """Names held by two or more distinct cards, with those cards' keys sorted."""
    return (cat.where(F.col("name").isNotNull())
            .groupBy("name")
            .agg(F.array_sort(F.collect_set("oracle_id")).alias("oracle_ids"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.size("oracle_ids") >= 2)
            .select("name", "oracle_ids", "rows"))


def commander_key_check(commanders: DataFrame) -> DataFrame:
    """Commander keys stored more than once, with the distinct row ids sorted."""
    return (commanders.groupBy("oracle_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.array_sort(F.collect_set("_dlt_id")).alias("row_ids"))
            .where(F.col("n") > 1))


def stale_commanders(commanders: DataFrame, cat: DataFrame) -> DataFrame:
    """Enriched commanders whose card is no longer in the catalog."""
    keys = cat.select("oracle_id").where(F.col("oracle_id").isNotNull())
    return (commanders.select("oracle_id", "name", "_dlt_id")
            .join(keys, "oracle_id", "left_anti")
            .dropDuplicates(["_dlt_id"]))


def unenriched_commanders(cat: DataFrame, commanders: DataFrame) -> DataFrame:
    """Catalog commanders absent from the last enrichment load."""
    loaded = commanders.select("oracle_id").where(F.col("oracle_id").isNotNull())
    return filter_commanders(cat).join(loaded, "oracle_id", "left_anti") \
        .select("oracle_id", "scryfall_id", "name")


def primary_key_check(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that are null or held by more than one row, with their row counts.

    Nulls in a key column group together.  A partial aggregate, so a heavily
    repeated key costs one shuffled record per input partition.
    """
    has_null = None
    for k in keys:
        term = F.col(k).isNull()
        has_null = term if has_null is None else (has_null | term)
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
            .where(has_null | (F.col("n") > 1)))
