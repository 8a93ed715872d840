"""Journal ratings written as plain SQL (DuckDB dialect)."""

from quire.plans.warehouse_sql import with_warehouse

JOURNAL_IMPACT_SQL = with_warehouse("""
SELECT journal, year, count(*) AS works, CAST(sum(n) AS BIGINT) AS citations, sum(n) / count(*) AS impact
FROM (
  SELECT p.journal, y.year, (SELECT count(*) FROM pairs c WHERE c.year = y.year AND c.cited = p.doi) AS n
  FROM (
    SELECT s.doi, s.container_title AS journal, year(s.publication_date) AS published
    FROM (SELECT s.* FROM stage s JOIN work_records w ON s.id = w.record_id WHERE s.doi <> 'unknown'
          QUALIFY row_number() OVER (PARTITION BY s.doi ORDER BY w.fetched_at DESC, s.id DESC) = 1) s
    WHERE s.publication_date IS NOT NULL AND trim(s.container_title) <> '') p
  JOIN (SELECT DISTINCT year FROM pairs) y ON y.year - p.published IN (1, 2))
GROUP BY journal, year
""").replace("WITH ", """WITH pairs AS (
  SELECT lower(citing) AS citing, lower(cited) AS cited, min(CAST(substr(creation, 1, 4) AS INTEGER)) AS year
  FROM citation_links WHERE regexp_matches(creation, '^[0-9]{4}') GROUP BY ALL),
""", 1)
