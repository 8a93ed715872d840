"""What the stored text indexes hold after all loads, written as plain SQL (DuckDB dialect)."""

from quire.plans.warehouse_sql import with_warehouse

TERM_COUNTS_SQL = with_warehouse("""
SELECT term, count(DISTINCT id) AS works, count(*) AS occurrences
FROM (
  SELECT s.id, unnest(regexp_extract_all(
    lower(replace(coalesce(s.title, '') || ' ' || coalesce(regexp_replace(s.abstract, '<[^>]+>', '', 'g'), ''),
                  'İ', 'i' || chr(775))),
    '[\\p{L}\\p{N}]+')) AS term
  FROM (SELECT s.* FROM stage s JOIN work_records w ON s.id = w.record_id
        QUALIFY row_number() OVER (PARTITION BY CASE WHEN s.doi = 'unknown' THEN 'id:' || s.id ELSE 'doi:' || s.doi END
                                   ORDER BY w.fetched_at DESC, s.id DESC) = 1) s)
GROUP BY term
""")
