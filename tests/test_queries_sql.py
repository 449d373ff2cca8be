"""Catalog, list, enrichment and manifest jobs against their SQL statements."""

from __future__ import annotations

import pytest

from deckmart.operators import expected_sql as ref
from deckmart.plans import catalog, enrichment, lists, manifests, marts
from deckmart.sources import expected_sql as src_ref
from tests.oracle import assert_same

CASES = [
    (catalog.project_cards, ref.PROJECT_CARDS_SQL),
    (catalog.filter_legal, ref.FILTER_LEGAL_SQL),
    (catalog.filter_paper, ref.FILTER_PAPER_SQL),
    (catalog.filter_commanders, ref.FILTER_COMMANDERS_SQL),
    (catalog.validate_bulk_cards, ref.VALIDATE_BULK_CARDS_SQL),
    (catalog.repeated_bulk_rows, ref.REPEATED_BULK_ROWS_SQL),
    (catalog.catalog_key_check, ref.CATALOG_KEY_CHECK_SQL),
    (catalog.catalog_name_collisions, ref.CATALOG_NAME_COLLISIONS_SQL),
    (lists.commander_key_check, ref.COMMANDER_KEY_CHECK_SQL),
    (lists.stale_commanders, ref.STALE_COMMANDERS_SQL),
    (lists.unenriched_commanders, ref.UNENRICHED_COMMANDERS_SQL),
    (lists.tagged_list_rows, ref.TAGGED_LIST_ROWS_SQL),
    (lists.normalize_section_headers, ref.NORMALIZE_SECTION_HEADERS_SQL),
    (lists.header_name_collisions, ref.HEADER_NAME_COLLISIONS_SQL),
    (lists.list_row_counts, ref.LIST_ROW_COUNTS_SQL),
    (lists.list_row_id_check, ref.LIST_ROW_ID_CHECK_SQL),
    (lists.preview_child_rows, ref.PREVIEW_CHILD_ROWS_SQL),
    (lists.orphan_list_rows, ref.ORPHAN_LIST_ROWS_SQL),
    (lists.commanders_without_lists, ref.COMMANDERS_WITHOUT_LISTS_SQL),
    (lists.missing_lists_report, ref.MISSING_LISTS_REPORT_SQL),
    (lists.multi_list_cards, ref.MULTI_LIST_CARDS_SQL),
    (marts.rate_anomalies, ref.RATE_ANOMALIES_SQL),
    (enrichment.enrich_with_retry, ref.ENRICH_WITH_RETRY_SQL),
    (enrichment.failed_enrichments, ref.FAILED_ENRICHMENTS_SQL),
    (enrichment.enrich_rows, ref.ENRICH_ROWS_SQL),
    (enrichment.call_log_report, ref.CALL_LOG_REPORT_SQL),
    (manifests.resolve_bulk_uri, src_ref.RESOLVE_BULK_URI_SQL),
    (manifests.latest_bulk_uri, src_ref.LATEST_BULK_URI_SQL),
    (manifests.manifest_entries, src_ref.MANIFEST_ENTRIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), sql, data_dir)
