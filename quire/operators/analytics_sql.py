"""Warehouse analytics as plain SQL (DuckDB dialect), for tests."""

from quire.plans.warehouse_sql import with_warehouse

AUTHOR_PRODUCTIVITY_SQL = with_warehouse("""
SELECT p.author_id, d.name, d.orcid, p.entries, p.primary_entries, p.first_year, p.last_year
FROM (SELECT ea.author_id, count(*) AS entries,
        count(*) FILTER (WHERE ea.is_primary_author) AS primary_entries,
        CAST(min(year(e.publication_date)) AS INTEGER) AS first_year,
        CAST(max(year(e.publication_date)) AS INTEGER) AS last_year
      FROM target_ea ea JOIN target_entry e ON ea.entry_id = e.entry_id
      GROUP BY ea.author_id) p
LEFT JOIN dim_author d ON p.author_id = d.author_id
""")

SELF_CITATION_SHARE_SQL = """
WITH pairs AS (
  SELECT lower(cited) AS cited, lower(citing) AS citing,
    max(CAST(lower(trim(journal_sc)) = 'yes' AS INTEGER)) AS j,
    max(CAST(lower(trim(author_sc)) = 'yes' AS INTEGER)) AS a
  FROM citation_links GROUP BY lower(cited), lower(citing))
SELECT cited, count(*) AS n_citing, CAST(sum(j) AS BIGINT) AS journal_self,
  CAST(sum(a) AS BIGINT) AS author_self, sum(j) / count(*) AS journal_self_share,
  sum(a) / count(*) AS author_self_share
FROM pairs GROUP BY cited
"""

PUBLISHER_YEAR_ROLLUP_SQL = with_warehouse("""
SELECT publisher, CAST(year(publication_date) AS INTEGER) AS year, count(*) AS entries,
  CAST(sum(is_referenced_by_count) AS BIGINT) AS citations,
  CAST(grouping(publisher, year(publication_date)) AS INTEGER) AS level
FROM target_entry GROUP BY ROLLUP (publisher, year(publication_date))
""")
