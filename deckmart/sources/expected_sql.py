"""Independent SQL statements of the manifest queries (see operators.expected_sql)."""

RESOLVE_BULK_URI_SQL = """
SELECT manifest_id, fetched_at,
       coalesce(len(list_filter(data, lambda e: e.name = 'Oracle Cards')) > 0, false) AS found,
       list_filter(data, lambda e: e.name = 'Oracle Cards')[1].download_uri AS download_uri
FROM card_manifests"""

LATEST_BULK_URI_SQL = """
WITH latest AS (
  SELECT * FROM card_manifests ORDER BY fetched_at DESC, manifest_id DESC LIMIT 1
)
SELECT manifest_id, fetched_at,
       list_filter(data, lambda e: e.name = 'Oracle Cards')[1].download_uri AS download_uri
FROM latest WHERE len(list_filter(data, lambda e: e.name = 'Oracle Cards')) > 0"""

MANIFEST_ENTRIES_SQL = """
SELECT manifest_id, CAST(pos - 1 AS INTEGER) AS position, data[pos].type AS type,
       data[pos].name AS name, data[pos].download_uri AS download_uri,
       data[pos].size AS size, data[pos].updated_at AS updated_at
FROM card_manifests, range(1, len(data) + 1) r(pos)
WHERE data IS NOT NULL"""
