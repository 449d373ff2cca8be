"""deckmart: card-catalog loads and deck-recommendation marts as Spark jobs.

The package turns a bulk card catalog, an enrichment API call log and the
per-commander recommendation lists into deduplicated, scored and ranked
recommendation tables.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so Catalyst can push filters into
the Parquet scans, prune columns and pick join strategies at run time.

Layout:

* ``functions``  - column expressions shared by many operators
* ``sources``    - readers: project tables, landed JSON bulk files, manifests
* ``operators``  - relational building blocks (catalog, lists, marts, checks)
* ``plans``      - whole jobs over a folder of tables, ``(spark, path) -> DataFrame``
* ``sinks``      - versioned table publishing with an atomic switch
* ``streaming``  - Structured Streaming variants of the call-log and mart jobs
"""

__version__ = "0.1.0"
