"""Load and publish jobs: catalog load, enrichment load, marts, refresh.

Every job that writes replaces whole tables through a
:class:`~deckmart.sinks.table_store.TableStore`, so a failed run leaves the
previous tables readable.  Destination folders are arguments; when none are
given, fresh folders below the session's shared checkpoint folder are used.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from deckmart.functions import child_table_name, stable_id
from deckmart.operators import catalog as cat_ops
from deckmart.operators import client_enrichment as client
from deckmart.operators import data_tests
from deckmart.operators import enrichment as enr
from deckmart.operators import lists as list_ops
from deckmart.operators import recommendations as recs
from deckmart.schemas import BULK_CARD, CATALOG_FIELDS
from deckmart.session import published_dir, scratch_dir
from deckmart.sinks.destinations import publish_namespace, resolve_destinations
from deckmart.sinks.scratch import stage_frame
from deckmart.sinks.table_store import CHILD_PARTITION, TableStore
from deckmart.sources import manifests, tables

LOG = logging.getLogger("deckmart.loads")

# Marts are written in key ranges, one per file (per-file statistics prune
# lookups); readers apply the marts' order themselves.  The second key splits a
# commander with very many cards over several files.
MART_CLUSTERING = {"card_recommendations": ["commander_oracle_id", "card_name"],
                   "commander_recommendations": ["edhrec_rank", "oracle_id"]}

CHILD_ROWS = ("_row_id string, _parent_id string, _list_idx bigint, card_name string, "
              "list_field string, section_header string, name string, sanitized string, "
              "num_decks bigint, potential_decks bigint, synergy double, cmc double, "
              "type_line string")

CATALOG_COLUMNS = ["scryfall_id" if c == "id" else c for c in CATALOG_FIELDS] + ["card_details"]


def new_load_id() -> str:
    """A load batch id: the UTC start time with microseconds."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")


def _roots(spark: SparkSession, roots: dict[str, str] | None, purpose: str) -> dict[str, str]:
    if roots:
        return roots
    base = published_dir(spark, purpose)
    return {"local": f"{base}/local", "cloud": f"{base}/cloud"}


def read_bulk_declared(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed bulk rows read with the declared schema: a mistyped column fails."""
    return spark.read.schema(BULK_CARD).parquet(f"{source_dir.rstrip('/')}/bulk_cards.parquet")


# -- catalog load -----------------------------------------------------------

def load_catalog(spark: SparkSession, source_dir: str, roots: dict[str, str] | None = None,
                 load_id: str | None = None) -> DataFrame:
    """Load the bulk rows into the ``oracle_cards`` table of each destination.

    Keeps Commander-legal paper cards and the 36 loader fields, stamps every
    row with the load id and a key-derived row id, and replaces the table in
    the cloud destination, then the local one (the second copies the first).
    The number of cards read is observed during the write and logged.
    Returns the loaded catalog columns.
    """
    roots = _roots(spark, roots, "catalog")
    load_id = load_id or new_load_id()
    seen = Observation("cards_read")
    bulk = read_bulk_declared(spark, source_dir).observe(seen, F.count(F.lit(1)).alias("n"))
    cat = (cat_ops.catalog(bulk)
           .withColumn("_load_id", F.lit(load_id))
           .withColumn("_row_id", stable_id("scryfall_id")))
    written = publish_namespace(spark, roots, ["cloud", "local"], {"oracle_cards": cat})
    cards_read = seen.get.get("n", 0)
    LOG.info("catalog load %s: %s cards read, %s cards loaded", load_id, cards_read,
             written["local"][0].rows)
    local = written["local"][0]
    return spark.read.parquet(local.path).select(*CATALOG_COLUMNS)


# -- marts ------------------------------------------------------------------

def publish_views(commanders: DataFrame, entries: DataFrame, cat: DataFrame) -> None:
    """Register the staging and intermediate results as session views."""
    cat_ops.stg_oracle_cards(cat).createOrReplaceTempView("stg_oracle_cards")
    recs.stg_commanders(commanders, cat).createOrReplaceTempView("stg_commanders")
    list_ops.tagged_list_rows(entries).createOrReplaceTempView("stg_commander_list_rows")
    recs.commander_card_recs(commanders, entries).createOrReplaceTempView(
        "int_commander_card_recommendations")


def write_marts(spark: SparkSession, commanders: DataFrame, entries: DataFrame,
                cat: DataFrame, root: str) -> DataFrame:
    """Replace both marts in ``root`` in one commit; returns (mart, rows)."""
    store = TableStore(spark, root)
    card = recs.card_recommendations_unordered(commanders, entries, cat)
    commander = recs.commander_recommendations_unordered(commanders, entries, cat)
    written = store.replace({"card_recommendations": card,
                             "commander_recommendations": commander},
                            cluster_by=MART_CLUSTERING)
    return spark.createDataFrame([(v.table_name, v.rows) for v in written],
                                 "mart string, rows bigint")


def build_marts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild both recommendation marts from the loaded tables and replace them."""
    commanders = tables.commanders(spark, source_dir)
    entries = tables.list_entries(spark, source_dir)
    # both marts read the catalog: de-duplicate the bulk rows once
    cat = stage_frame(spark, cat_ops.catalog(tables.bulk_cards(spark, source_dir)), "catalog")
    publish_views(commanders, entries, cat)
    return write_marts(spark, commanders, entries, cat, root or published_dir(spark, "marts"))


def run_data_tests(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild both marts, then test them and the loaded tables: one row per test."""
    root = root or scratch_dir(spark, "tested-marts")
    build_marts(spark, source_dir, root)
    marts = TableStore(spark, root)
    return data_tests.recommendation_tests(
        cat_ops.catalog(tables.bulk_cards(spark, source_dir), "oracle_id"),
        tables.commanders(spark, source_dir), tables.list_entries(spark, source_dir),
        marts.read("card_recommendations"), marts.read("commander_recommendations"))


# -- enrichment load --------------------------------------------------------

def enrichment_tables(roots: DataFrame, children: DataFrame, cat: DataFrame,
                      load_id: str) -> tuple[DataFrame, DataFrame]:
    """The root table and the child rows (tagged with their child table) of a load.

    Parent ids come from the catalog's commanders, which have the names and keys of
    ``roots``, so the replies are not gathered a second time for them.  Commanders that
    share a name each get their own copy of its child rows.
    """
    root = (roots.withColumn("_load_id", F.lit(load_id))
            .withColumn("_row_id", enr.root_row_id("scryfall_id")))
    kids = (enr.children_of_roots(children, enr.catalog_commanders(cat))
            .select(F.col("row_id").alias("_row_id"), F.col("parent_id").alias("_parent_id"),
                    F.col("list_idx").alias("_list_idx"), "card_name", "list_field",
                    "section_header", "name", "sanitized", "num_decks", "potential_decks",
                    "synergy", "cmc", "type_line",
                    child_table_name("list_field", "section_header").alias(CHILD_PARTITION)))
    return root, kids


def fail_on_header_collisions(children: DataFrame) -> None:
    """Raise when two distinct headers of one field map to one child table name."""
    clash = (children.select(CHILD_PARTITION, "section_header").distinct()
             .groupBy(CHILD_PARTITION).agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") > 1).limit(1).collect())
    if clash:
        raise ValueError(f"section headers collide on child table {clash[0][CHILD_PARTITION]}")


def load_enriched(spark: SparkSession, source_dir: str, roots: dict[str, str] | None = None,
                  destination: str = "both", load_id: str | None = None,
                  client_factory=None, partitions: int | None = None) -> DataFrame:
    """Enrich every catalog commander and replace ``commanders`` and its child tables.

    Replies come from the call log in ``source_dir``, or, when
    ``client_factory`` is given, from a live client called once per
    commander and method (``partitions`` bounds the concurrent clients).
    Returns one row per written table of the first destination:
    ``(table_name, rows)``.
    """
    order = resolve_destinations(destination)
    roots = _roots(spark, roots, "enrichment")
    written = _publish_enrichment(spark, source_dir, roots, order, load_id,
                                  client_factory=client_factory, partitions=partitions)
    first = written[order[0]]
    return spark.createDataFrame([(v.table_name, v.rows) for v in first],
                                 "table_name string, rows bigint")


def _publish_enrichment(spark, source_dir, roots, order, load_id=None, outcomes=None,
                        client_factory=None, partitions=None):
    """Build the root and child tables of an enrichment load and publish them.

    Replies come from ``outcomes`` when given (a resumed run), from a live
    client when ``client_factory`` is given, else from the call log; either
    way they are staged once before the root and child tables read them.
    """
    cat = cat_ops.catalog(tables.bulk_cards(spark, source_dir).where(cat_ops.is_commander()))
    if client_factory is not None:
        # one pass of client calls, staged before anything reads it twice
        root_rows = stage_frame(spark, client.enrich_with_client(
            cat, client_factory, partitions=partitions).drop("calls"), "client-replies")
        outcomes = client.replies_as_outcomes(root_rows)
    else:
        calls = tables.api_calls(spark, source_dir)
        if outcomes is None:
            outcomes = stage_frame(spark, enr.enrich_with_retry(calls), "call-outcomes")
        root_rows = enr.with_replies(cat, outcomes)
    replies = enr.list_replies(outcomes).repartition("card_name")
    root, kids = enrichment_tables(root_rows, enr.unnest_children(replies), cat,
                                   load_id or new_load_id())
    # Rows of one reply come out of one task; rebalancing groups them per
    # child table and lets adaptive execution split oversized partitions,
    # so no single task writes a huge reply's rows alone.
    kids = kids.hint("rebalance", CHILD_PARTITION)
    return publish_namespace(spark, roots, order, {"commanders": root}, children=kids,
                             check_children=fail_on_header_collisions)


def publish_commanders(spark: SparkSession, source_dir: str, destination: str = "both",
                       roots: dict[str, str] | None = None, client_factory=None,
                       partitions: int | None = None) -> DataFrame:
    """Write one enrichment result to ``local``, ``cloud`` or ``both`` (local first).

    The destination is validated before anything runs; the enrichment is
    computed once and copied to the second destination.  Returns
    ``(destination, rows)`` in write order.
    """
    order = resolve_destinations(destination)
    roots = _roots(spark, roots, "publish")
    written = _publish_enrichment(spark, source_dir, roots, order,
                                  client_factory=client_factory, partitions=partitions)
    out = [(dest, next(v.rows for v in written[dest] if v.table_name == "commanders"))
           for dest in order]
    return spark.createDataFrame(out, "destination string, rows bigint")


# -- refresh ----------------------------------------------------------------

def refresh_all(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Catalog load, enrichment from the call log and both marts, end to end.

    The bulk file is looked up in the latest manifest first; the job stops if
    it has no Oracle Cards entry.  Returns the card mart.
    """
    manifests.latest_bulk_uri(tables.refresh_manifests(spark, source_dir)).collect()
    return card_mart_of_crawl(spark, source_dir, root or scratch_dir(spark, "refresh"))


def crawl_tables(spark: SparkSession, source_dir: str, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the catalog and the logged replies below ``base``: catalog, commanders, list entries."""
    outcomes = stage_frame(spark, enr.enrich_with_retry(tables.api_calls(spark, source_dir)), "call-outcomes")
    cat = cat_ops.catalog(read_bulk_declared(spark, source_dir))
    # replies are dealt by name while they are still compact, not as the rows they unfold to
    root_tbl, kids = enrichment_tables(enr.with_replies(enr.catalog_commanders(cat), outcomes),
                                       enr.unnest_children(enr.list_replies(outcomes).repartition("card_name")),
                                       cat, new_load_id())
    store = TableStore(spark, f"{base}/main")
    store.replace({"catalog": cat, "commanders": commander_rows(root_tbl),
                   "list_entries": list_entry_rows(kids)})
    return store.read("catalog"), store.read("commanders"), store.read("list_entries")


def card_mart_of_crawl(spark: SparkSession, source_dir: str, base: str) -> DataFrame:
    """Load the catalog and the logged replies below ``base``; build and return the card mart."""
    cat, commanders, entries = crawl_tables(spark, source_dir, base)
    write_marts(spark, commanders, entries, cat, f"{base}/marts")
    return recs.order_card_recommendations(TableStore(spark, f"{base}/marts")
                                           .read("card_recommendations"))


def commander_rows(root: DataFrame) -> DataFrame:
    """Rows of a loaded root table under the names that the marts read."""
    return root.select(F.col("_row_id").alias("_dlt_id"), "oracle_id", "name", "scryfall_id")


def list_entry_rows(kids: DataFrame) -> DataFrame:
    """Loaded child rows of all sections under the names that the marts read."""
    return kids.select(F.col("_row_id").alias("_dlt_id"), F.col("_parent_id").alias("_dlt_parent_id"),
                       F.col("_list_idx").alias("_dlt_list_idx"), "list_field", "section_header",
                       "name", "sanitized", "num_decks", "potential_decks", "synergy", "cmc",
                       "type_line")


# -- reports ----------------------------------------------------------------

def load_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cards read, cards loaded into the catalog, commanders enriched (null on failure)."""
    bulk = tables.bulk_cards(spark, source_dir)
    read = bulk.count()
    loaded = cat_ops.catalog(bulk, "scryfall_id").count()
    try:
        enriched = enr.enrich_rows(cat_ops.catalog(bulk, *cat_ops.COMMANDER_COLUMNS), tables.api_calls(spark, source_dir)) \
            .count()
    except Exception as exc:
        if "enrichment incomplete" not in str(exc):
            raise
        enriched = None
    return spark.createDataFrame([(read, loaded, enriched)],
                                 "cards_read bigint, cards_loaded bigint, "
                                 "commanders_enriched bigint")


def stage_enrichment_namespace(spark: SparkSession, source_dir: str,
                               root: str | None = None) -> TableStore:
    """Publish loaded commanders and their list entries as a namespace of tables.

    The root table is ``commanders``; list entries are split into one child
    table per (field, normalised header), written in one partitioned pass.
    """
    root = root or scratch_dir(spark, "namespace")
    commanders = tables.commanders(spark, source_dir)
    entries = tables.list_entries(spark, source_dir).withColumn(
        CHILD_PARTITION, child_table_name("list_field", "section_header"))
    publish_namespace(spark, {"local": root}, ["local"], {"commanders": commanders},
                      children=entries)
    return TableStore(spark, root)


def enrichment_table_names(spark: SparkSession, source_dir: str) -> list[str]:
    """Table names a load of these tables produces: ``commanders`` plus one per section.

    One distinct aggregate over (field, header); the data is not copied.
    """
    names = (tables.list_entries(spark, source_dir)
             .select(child_table_name("list_field", "section_header").alias("t"))
             .distinct().collect())  # one row per child table
    return sorted({"commanders"} | {r.t for r in names})


def list_child_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tables of the enrichment namespace, in name order (code points).

    For a namespace already published, :meth:`TableStore.list_tables` lists
    its committed tables the same way.
    """
    names = enrichment_table_names(spark, source_dir)
    return spark.createDataFrame([(n,) for n in names], "table_name string") \
        .orderBy("table_name")


def describe_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every column and type of every table of the enrichment namespace.

    The root table has the commanders' columns; each child table has the
    list-entry columns.  Schemas come from the Parquet footers, not the data.
    """
    root_schema = tables.commanders(spark, source_dir).schema
    child_schema = tables.list_entries(spark, source_dir).schema
    rows = []
    for name in enrichment_table_names(spark, source_dir):
        schema = root_schema if name == "commanders" else child_schema
        for pos, field in enumerate(schema.fields):
            rows.append((name, pos, field.name, field.dataType.simpleString(),
                         field.nullable))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, "
                                       "data_type string, nullable boolean")


def replace_table(spark: SparkSession, root: str, name: str, new_rows: DataFrame) -> DataFrame:
    """Replace table ``name`` of the namespace at ``root`` with ``new_rows``.

    The new version is written beside the old one; readers switch in one
    commit.  Returns the table's content after the switch.
    """
    store = TableStore(spark, root)
    store.replace({name: new_rows})
    return store.read(name)


# -- marts from loaded namespaces ---------------------------------------------

def marts_from_namespaces(spark: SparkSession, catalog_root: str, enrichment_root: str,
                          marts_root: str) -> DataFrame:
    """Build both marts from the loaded catalog and enrichment namespaces.

    Reads ``oracle_cards`` from the catalog namespace, and ``commanders`` and the child
    tables of all sections (one folder, read once) from the enrichment namespace.  Replaces
    both marts and returns ``(mart, rows)``.
    """
    loaded = TableStore(spark, enrichment_root)
    return write_marts(spark, commander_rows(loaded.read("commanders")),
                       list_entry_rows(loaded.read_parts(CHILD_ROWS)),
                       TableStore(spark, catalog_root).read("oracle_cards"), marts_root)


def marts_from_loads(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Run both loads, then build the marts from what they published.

    The whole batch flow in its three steps - catalog load, enrichment
    load, transform over the two loaded namespaces - each reading only what
    the previous step published.  Returns ``(mart, rows)``.
    """
    base = root or scratch_dir(spark, "loads-and-marts")
    cat_roots = {"cloud": f"{base}/catalog-cloud", "local": f"{base}/catalog"}
    load_catalog(spark, source_dir, roots=cat_roots)
    load_enriched(spark, source_dir, roots={"local": f"{base}/enrichment"},
                  destination="local")
    return marts_from_namespaces(spark, cat_roots["local"], f"{base}/enrichment",
                                 f"{base}/marts")
