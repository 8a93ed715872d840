"""The history of works written as plain SQL (DuckDB dialect)."""

from quire.plans.warehouse_sql import with_warehouse

WORK_HISTORY_SQL = with_warehouse("""
SELECT doi, CAST(row_number() OVER w AS INTEGER) AS state_no, source_id, fetched_at AS valid_from,
  lead(fetched_at) OVER w AS valid_to, s.*
FROM (
  SELECT *, lag(s) OVER (PARTITION BY doi ORDER BY fetched_at) AS before,
    row_number() OVER (PARTITION BY doi ORDER BY fetched_at) AS n
  FROM (
    SELECT s.doi, s.id AS source_id, w.fetched_at,
      {'title': s.title, 'publisher': s.publisher, 'type': s.type, 'publication_date': s.publication_date,
       'score': s.score, 'is_referenced_by_count': s.is_referenced_by_count} AS s
    FROM stage s JOIN work_records w ON s.id = w.record_id WHERE s.doi <> 'unknown'
    QUALIFY row_number() OVER (PARTITION BY s.doi, w.fetched_at ORDER BY s.id DESC) = 1))
WHERE n = 1 OR s IS DISTINCT FROM before
WINDOW w AS (PARTITION BY doi ORDER BY fetched_at)
""")
