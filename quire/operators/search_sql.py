"""Search queries as plain SQL (DuckDB dialect) over the landed tables, for
tests of the DataFrame versions.  Parameters are the defaults of the jobs."""

from quire.plans.warehouse_sql import WAREHOUSE_CTES, with_warehouse

FACET_TOTALS_SQL = with_warehouse(
    "SELECT entry_type_name, count(DISTINCT title) AS title_count FROM details "
    "GROUP BY entry_type_name ORDER BY entry_type_name NULLS LAST")

_TITLE_DATA = "is_primary_author AND lower(title) LIKE '%data%'"

FILTERED_FACET_COUNTS_SQL = with_warehouse(
    f"SELECT entry_type_name, count(DISTINCT title) AS title_count FROM details "
    f"WHERE {_TITLE_DATA} GROUP BY entry_type_name ORDER BY entry_type_name NULLS LAST")

FACET_RATIO_SQL = "WITH " + WAREHOUSE_CTES.strip() + f""",
totals AS (SELECT entry_type_name, count(DISTINCT title) AS total FROM details
           GROUP BY entry_type_name),
kept AS (SELECT entry_type_name, count(DISTINCT title) AS filtered FROM details
         WHERE {_TITLE_DATA} GROUP BY entry_type_name)
SELECT t.entry_type_name, t.total, coalesce(k.filtered, 0) AS filtered,
       coalesce(k.filtered, 0) / t.total AS share,
       CAST(sum(t.total) OVER () AS BIGINT) AS grand_total
FROM totals t LEFT JOIN kept k ON t.entry_type_name IS NOT DISTINCT FROM k.entry_type_name
ORDER BY t.entry_type_name NULLS LAST
"""

_LIST_COLUMNS = ("doi, title, author_name, is_primary_author, orcid, publisher, "
                 "publication_date, language, score, container_title, page, isbn, "
                 "reference_count, is_referenced_by_count, citations, cited_by, volume, "
                 "issue, organization_name, entry_type_name, abstract")

_HAS = "coalesce(lower({c}) LIKE '%data%', false)"

LIST_ENTRIES_SQL = "WITH " + WAREHOUSE_CTES.strip() + f""",
m AS (SELECT * FROM details
      WHERE {_HAS.format(c='title')} OR {_HAS.format(c='author_name')}
         OR {_HAS.format(c='publisher')}),
firsts AS (SELECT *, row_number() OVER (PARTITION BY title, author_name
             ORDER BY organization_name NULLS LAST, entry_id) AS rn FROM m)
SELECT {_LIST_COLUMNS} FROM firsts WHERE rn = 1
ORDER BY title NULLS LAST, author_name NULLS LAST, organization_name NULLS LAST, entry_id
LIMIT 10
"""

LOOKUP_BY_DOI_SQL = "WITH " + WAREHOUSE_CTES.strip() + """
SELECT * FROM details
WHERE doi = (SELECT doi FROM target_entry ORDER BY entry_id LIMIT 1)
"""

_HEADS = """heads AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title
         ORDER BY entry_id, author_name NULLS LAST, organization_name NULLS LAST) AS rn
         FROM details WHERE is_primary_author) WHERE rn = 1)"""

SEARCH_PAGE_SQL = "WITH " + WAREHOUSE_CTES.strip() + f""",
{_HEADS},
numbered AS (SELECT *, row_number() OVER (ORDER BY title NULLS LAST) AS pos FROM heads)
SELECT CAST(pos AS BIGINT) AS row_number, title,
  CASE WHEN year(publication_date) > 1000 AND year(publication_date) < 3000
       THEN CAST(year(publication_date) AS INTEGER) END AS year,
  CASE WHEN doi IS NULL OR doi = '' THEN 'N/A' WHEN length(doi) > 30
       THEN substr(doi, 1, 30) || '...' ELSE doi END AS doi_label,
  CASE WHEN title IS NULL OR title = '' THEN 'N/A' WHEN length(title) > 200
       THEN substr(title, 1, 200) || '...' ELSE title END AS title_label,
  CASE WHEN abstract IS NULL OR abstract = '' THEN 'N/A' WHEN length(abstract) > 300
       THEN substr(abstract, 1, 300) || '...' ELSE abstract END AS abstract_label,
  CASE WHEN organization_name IS NULL OR organization_name = '' THEN 'N/A'
       WHEN length(organization_name) > 30 THEN substr(organization_name, 1, 30) || '...'
       ELSE organization_name END AS organization_label,
  CASE WHEN publisher IS NULL OR publisher = '' THEN 'N/A' ELSE publisher END
    AS publisher_label,
  CASE WHEN reference_count IS NULL OR reference_count = 0 THEN 'N/A'
       ELSE CAST(reference_count AS VARCHAR) END AS reference_label,
  CASE WHEN is_referenced_by_count IS NULL OR is_referenced_by_count = 0 THEN 'N/A'
       ELSE CAST(is_referenced_by_count AS VARCHAR) END AS cited_label,
  'https://doi.org/' || doi AS doi_url,
  true AS has_previous,
  (SELECT count(*) FROM heads) > 50 AS has_next
FROM numbered WHERE pos > 25 AND pos <= 50
"""

KNOWN_CITATION_DOIS_SQL = "WITH " + WAREHOUSE_CTES.strip() + f""",
{_HEADS},
page AS (SELECT * FROM heads ORDER BY title NULLS LAST LIMIT 10),
cands AS (SELECT DISTINCT lower(x) AS doi FROM (
            SELECT unnest(coalesce(citations, []) || coalesce(cited_by, [])) AS x FROM page)
          WHERE x IS NOT NULL AND x <> ''),
known AS (SELECT doi, false AS on_page FROM cands
          WHERE doi IN (SELECT lower(doi) FROM details WHERE doi IS NOT NULL)
          UNION ALL
          SELECT lower(doi), true FROM page WHERE doi IS NOT NULL)
SELECT doi, bool_or(on_page) AS on_page FROM known GROUP BY doi
"""

FACETED_SEARCH_SQL = "WITH " + WAREHOUSE_CTES.strip() + f""",
{_HEADS},
page AS (SELECT * FROM heads ORDER BY title NULLS LAST LIMIT 10),
authors AS (
  SELECT title, list(s ORDER BY s.name NULLS LAST, s.orcid NULLS LAST,
                     s.is_primary NULLS LAST) AS author_details
  FROM (SELECT DISTINCT title, {{'name': author_name, 'orcid': orcid,
                                 'is_primary': is_primary_author}} AS s
        FROM details WHERE title IN (SELECT title FROM page))
  GROUP BY title)
SELECT p.title, entry_type_name, doi, publication_date, publisher, reference_count,
  is_referenced_by_count, organization_name, container_title, score, volume, issue, language,
  isbn, page, abstract, citations, cited_by, author_name, a.author_details
FROM page p LEFT JOIN authors a ON p.title = a.title
"""
