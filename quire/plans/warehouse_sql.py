"""The warehouse build written as plain SQL (DuckDB dialect) over the landed
tables, as an independent statement of what the DataFrame models compute.
Tests compare the models with these queries."""


def key_sql(*parts: str) -> str:
    """SQL of the 60-bit surrogate key of text parts (nulls as empty text)."""
    joined = ", ".join(f"coalesce(CAST({p} AS VARCHAR), '')" for p in parts)
    return f"('0x' || substr(md5(concat_ws(chr(31), {joined})), 1, 15))::BIGINT"


def list_part_sql(expr: str) -> str:
    return f"coalesce(array_to_string({expr}, chr(30)), '')"


MARKUP = "'<[^>]+>'"
AS_OF_SQL = "TIMESTAMP '2025-07-06 00:00:00'"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, {MARKUP}, '', 'g')"


def _org(expr: str) -> str:
    return f"trim(replace({_strip(expr)}, '\"', ''))"


_DP = "w.issued.date_parts[1]"
_NON_EMPTY = "lambda x: x IS NOT NULL AND x <> ''"

WAREHOUSE_CTES = f"""
citing_lists AS (
  SELECT cited_key, list_sort(list(citing)) AS cited_by
  FROM (SELECT DISTINCT lower(cited) AS cited_key, lower(citing) AS citing
        FROM citation_links WHERE citing IS NOT NULL AND cited IS NOT NULL)
  GROUP BY cited_key),
raw_works AS (
  SELECT w.record_id AS id, w.doi,
    CASE WHEN w.title IS NULL THEN 'Unknown' ELSE w.title[1] END AS title,
    coalesce(w.publisher, 'Unknown') AS publisher,
    coalesce(w.work_type, 'Unknown') AS type,
    w.score,
    CASE WHEN len({_DP}) = 1 AND {_DP}[1] IS NOT NULL THEN printf('%d-01-01', {_DP}[1])
         WHEN len({_DP}) = 2 AND {_DP}[1] IS NOT NULL AND {_DP}[2] IS NOT NULL
           THEN printf('%d-%02d-01', {_DP}[1], {_DP}[2])
         WHEN len({_DP}) = 3 AND {_DP}[1] IS NOT NULL AND {_DP}[2] IS NOT NULL
              AND {_DP}[3] IS NOT NULL
           THEN printf('%d-%02d-%02d', {_DP}[1], {_DP}[2], {_DP}[3]) END AS issued,
    w.container_title[1] AS container_title, w.page,
    coalesce(w.isbn, []::VARCHAR[]) AS isbn, w.reference_count, w.is_referenced_by_count,
    CASE WHEN len(list_filter(list_transform(w."references", lambda r: r.doi), {_NON_EMPTY})) > 0
         THEN list_filter(list_transform(w."references", lambda r: r.doi), {_NON_EMPTY})
    END AS citations,
    c.cited_by, w.volume, w.issue, w.language,
    coalesce(list_transform(w.authors, lambda a: {{
      'name': coalesce(a.given, 'Unknown') || ' ' || coalesce(a.family, 'Unknown'),
      'orcid': a.orcid,
      'affiliations': CASE WHEN len(list_filter(list_transform(a.affiliation, lambda y: y.name),
                                                {_NON_EMPTY})) > 0
                      THEN list_filter(list_transform(a.affiliation, lambda y: y.name), {_NON_EMPTY})
                      END}}), []) AS authors,
    w.abstract
  FROM work_records w LEFT JOIN citing_lists c ON lower(w.doi) = c.cited_key
  WHERE NOT (coalesce(len(w.title) = 0, false) OR coalesce(len({_DP}) = 0, false))),
stage AS (
  SELECT id, coalesce(lower(doi), 'unknown') AS doi, trim(title) AS title,
    trim(publisher) AS publisher, lower(type) AS type,
    try_cast(issued AS DATE) AS publication_date, lower(language) AS language, authors,
    score, container_title, page, isbn, reference_count, is_referenced_by_count, citations,
    cited_by, volume, issue, abstract
  FROM raw_works WHERE title IS NOT NULL),
author_elems AS (
  SELECT {_strip('a.name')} AS name, a.orcid AS orcid, a.affiliations AS affiliations
  FROM (SELECT unnest(authors) AS a FROM stage)),
dim_author AS (
  SELECT {key_sql('name', 'orcid', list_part_sql('affiliations'))} AS author_id, name, orcid,
    affiliations AS organizations
  FROM (SELECT DISTINCT name, orcid, affiliations FROM author_elems WHERE name IS NOT NULL)),
dim_org AS (
  SELECT {key_sql('name')} AS id, name
  FROM (SELECT DISTINCT {_org('x')} AS name
        FROM (SELECT unnest(a.affiliations) AS x
              FROM (SELECT unnest(authors) AS a FROM stage) WHERE a.name IS NOT NULL))
  WHERE name NOT IN ('', 'null')),
new_types AS (
  SELECT DISTINCT type AS entry_type_name FROM stage
  WHERE type IS NOT NULL AND type NOT IN (SELECT entry_type_name FROM entry_types)),
dim_entry_type AS (
  SELECT entry_type_id, entry_type_name, entry_type_desc FROM entry_types
  UNION ALL
  SELECT (SELECT coalesce(max(entry_type_id), 0) FROM entry_types)
           + row_number() OVER (ORDER BY entry_type_name),
         entry_type_name, NULL FROM new_types),
fact AS (
  SELECT {key_sql('id', 'doi', 'title', 'publisher')} AS entry_id, id AS source_id, doi, title,
    publisher, type, publication_date, language, authors, score, container_title, page, isbn,
    reference_count, is_referenced_by_count, citations, cited_by, volume, issue,
    {_strip('abstract')} AS abstract
  FROM stage),
bridge_ea AS (
  SELECT entry_id, {key_sql('name_c', 'orcid', list_part_sql('aff'))} AS author_id,
    name_c AS author_name, CAST(ord AS INTEGER) AS ordinality
  FROM (SELECT entry_id, {_strip('a.name')} AS name_c, a.orcid AS orcid,
               a.affiliations AS aff, ord
        FROM (SELECT entry_id, unnest(authors) AS a, generate_subscripts(authors, 1) AS ord
              FROM fact))),
bridge_ao AS (
  SELECT {key_sql('author_id', 'organization_name', 'ordinality')}
           AS author_organization_surrogate_id, author_id, organization_name, ordinality
  FROM (SELECT author_id, {_org('x')} AS organization_name, CAST(ord AS INTEGER) AS ordinality
        FROM (SELECT author_id, unnest(organizations) AS x,
                     generate_subscripts(organizations, 1) AS ord
              FROM dim_author WHERE organizations IS NOT NULL))
  WHERE organization_name NOT IN ('', 'null')),
target_entry AS (
  SELECT f.*, t.entry_type_id,
    CASE WHEN year(f.publication_date) <= 1999 THEN 'legacy'
         ELSE CAST(year(f.publication_date) AS VARCHAR) END AS pub_year
  FROM fact f LEFT JOIN dim_entry_type t ON f.type = t.entry_type_name
  WHERE f.publication_date BETWEEN DATE '1900-01-01' AND DATE '2030-12-31'),
target_ea AS (
  SELECT {key_sql('entry_id', 'author_id')} AS entry_author_surrogate_id, author_id, entry_id,
    author_sequence = 1 AS is_primary_author, author_sequence
  FROM (SELECT entry_id, author_id, min(ordinality) AS author_sequence FROM bridge_ea
        WHERE entry_id IN (SELECT entry_id FROM target_entry) GROUP BY entry_id, author_id)),
target_ao AS (
  SELECT author_organization_surrogate_id, author_id,
    {key_sql('organization_name')} AS organization_id, ordinality AS affiliation_sequence,
    ordinality = 1 AS is_primary_organization
  FROM bridge_ao),
details AS (
  SELECT e.entry_id, e.doi, e.title, ea.author_id, da.name AS author_name,
    ea.is_primary_author, da.orcid, e.publisher, e.publication_date, e.language, e.score,
    e.container_title, e.page, e.isbn, e.reference_count, e.is_referenced_by_count,
    e.citations, e.cited_by, e.volume, e.issue, o.name AS organization_name,
    t.entry_type_name, e.abstract
  FROM target_entry e
  LEFT JOIN target_ea ea ON e.entry_id = ea.entry_id
  LEFT JOIN dim_author da ON ea.author_id = da.author_id
  LEFT JOIN target_ao ao ON ea.author_id = ao.author_id
  LEFT JOIN dim_org o ON ao.organization_id = o.id
  LEFT JOIN dim_entry_type t ON e.entry_type_id = t.entry_type_id),
edges AS (
  SELECT citing_doi, cited_doi,
    CASE WHEN max(r) = 1 AND max(i) = 1 THEN 'both' WHEN max(r) = 1 THEN 'references'
         ELSE 'citation_index' END AS source
  FROM (SELECT doi AS citing_doi, lower(x) AS cited_doi, 1 AS r, 0 AS i
        FROM (SELECT doi, unnest(citations) AS x FROM target_entry WHERE doi <> 'unknown')
        WHERE x IS NOT NULL AND x <> ''
        UNION ALL
        SELECT lower(x), doi, 0, 1
        FROM (SELECT doi, unnest(cited_by) AS x FROM target_entry WHERE doi <> 'unknown')
        WHERE x IS NOT NULL AND x <> '')
  GROUP BY citing_doi, cited_doi)
"""


def with_warehouse(select: str) -> str:
    return "WITH " + WAREHOUSE_CTES.strip() + "\n" + select


ENTRY_TYPE_DIMENSION_SQL = with_warehouse(
    "SELECT CAST(entry_type_id AS BIGINT) AS entry_type_id, entry_type_name, entry_type_desc "
    "FROM dim_entry_type")

ORGANIZATION_DIMENSION_SQL = with_warehouse(
    "SELECT id, name, NULL::VARCHAR AS address, NULL::VARCHAR AS contact_1, "
    "NULL::VARCHAR AS contact_2, NULL::VARCHAR AS email, NULL::VARCHAR AS org_type, "
    f"{AS_OF_SQL} AS updated_at FROM dim_org")

TARGET_ENTRY_AUTHOR_SQL = with_warehouse(
    f"SELECT entry_author_surrogate_id, author_id, entry_id, is_primary_author, "
    f"author_sequence, {AS_OF_SQL} AS updated_at FROM target_ea")

TARGET_AUTHOR_ORGANIZATION_SQL = with_warehouse(
    f"SELECT author_organization_surrogate_id, author_id, organization_id, "
    f"affiliation_sequence, is_primary_organization, {AS_OF_SQL} AS updated_at FROM target_ao")

QUARANTINE_SQL = f"""
WITH t AS (
  SELECT record_id, doi, title, issued.date_parts[1] AS dp1,
    CASE WHEN len(issued.date_parts[1]) = 1 AND issued.date_parts[1][1] IS NOT NULL
           THEN printf('%d-01-01', issued.date_parts[1][1])
         WHEN len(issued.date_parts[1]) = 2 AND issued.date_parts[1][1] IS NOT NULL
              AND issued.date_parts[1][2] IS NOT NULL
           THEN printf('%d-%02d-01', issued.date_parts[1][1], issued.date_parts[1][2])
         WHEN len(issued.date_parts[1]) = 3 AND issued.date_parts[1][1] IS NOT NULL
              AND issued.date_parts[1][2] IS NOT NULL AND issued.date_parts[1][3] IS NOT NULL
           THEN printf('%d-%02d-%02d', issued.date_parts[1][1], issued.date_parts[1][2],
                       issued.date_parts[1][3]) END AS txt
  FROM work_records),
r AS (
  SELECT record_id, doi,
    CASE WHEN coalesce(len(title) = 0, false) THEN 'empty_title'
         WHEN coalesce(len(dp1) = 0, false) THEN 'empty_date_parts'
         WHEN txt IS NOT NULL AND try_cast(txt AS DATE) IS NULL THEN 'invalid_date'
         WHEN txt IS NULL THEN 'missing_date'
         WHEN NOT try_cast(txt AS DATE) BETWEEN DATE '1900-01-01' AND DATE '2030-12-31'
           THEN 'date_out_of_range' END AS reason
  FROM t)
SELECT record_id, doi, reason FROM r WHERE reason IS NOT NULL
"""

CITATION_EDGES_SQL = with_warehouse("SELECT citing_doi, cited_doi, source FROM edges")

CITATIONS_WITHIN_CORPUS_SQL = "WITH " + WAREHOUSE_CTES.strip() + """,
corpus AS (SELECT doi, max(is_referenced_by_count) AS reported_citations
           FROM target_entry WHERE doi <> 'unknown' GROUP BY doi)
SELECT c.doi, count(*) AS in_corpus_citing, c.reported_citations
FROM edges e JOIN corpus c ON e.cited_doi = c.doi
WHERE e.citing_doi <> e.cited_doi AND e.citing_doi IN (SELECT doi FROM corpus)
GROUP BY c.doi, c.reported_citations
"""

ENTRIES_BY_YEAR_RANGE_SQL = with_warehouse(
    "SELECT entry_id, doi, title, publication_date, pub_year FROM target_entry "
    "WHERE year(publication_date) BETWEEN 1995 AND 2004")

RECENT_ENTRIES_SQL = with_warehouse(
    "SELECT CAST(row_number() OVER (ORDER BY publication_date DESC, entry_id) AS INTEGER) "
    "AS rank, entry_id, doi, title, publication_date FROM target_entry "
    "ORDER BY publication_date DESC, entry_id LIMIT 10")

AUTHOR_DIMENSION_SQL = with_warehouse(
    f"SELECT author_id, name, orcid, organizations, {AS_OF_SQL} AS updated_at FROM dim_author")

ENTRY_AUTHOR_BRIDGE_SQL = with_warehouse(
    f"SELECT entry_id, author_id, author_name, ordinality, {AS_OF_SQL} AS updated_at "
    f"FROM bridge_ea")

AUTHOR_ORGANIZATION_BRIDGE_SQL = with_warehouse(
    f"SELECT author_organization_surrogate_id, author_id, organization_name, ordinality, "
    f"{AS_OF_SQL} AS updated_at FROM bridge_ao")

ENTRY_DETAILS_SQL = with_warehouse("SELECT * FROM details")

PREVIEW_WORKS_SQL = with_warehouse(
    "SELECT id, title, array_to_string(list_transform(authors, lambda a: a.name), ', ') "
    "AS authors, doi, publisher, issued FROM raw_works ORDER BY id LIMIT 5")

CURRENT_WORKS_SQL = with_warehouse("""
SELECT doi, source_id, batch_id, fetched_at, title, publisher, type, publication_date, score,
  is_referenced_by_count
FROM (SELECT s.doi, s.id AS source_id, w.batch_id, w.fetched_at, s.title, s.publisher, s.type,
        s.publication_date, s.score, s.is_referenced_by_count,
        row_number() OVER (
          PARTITION BY CASE WHEN s.doi = 'unknown' THEN 'id:' || CAST(s.id AS VARCHAR)
                            ELSE 'doi:' || s.doi END
          ORDER BY w.fetched_at DESC, s.id DESC) AS rn
      FROM stage s JOIN work_records w ON s.id = w.record_id)
WHERE rn = 1
""")

_WORDS = "'[\\p{L}\\p{N}]+'"
_FULL_LOWER = "lower(replace({x}, chr(304), 'i' || chr(775)))"

EXTRACT_SEARCH_SCOPED_SQL = f"""
SELECT record_id, doi, title[1] AS title, score FROM work_records
WHERE list_has_all(
  coalesce(regexp_extract_all({_FULL_LOWER.format(x='title[1]')}, {_WORDS}), [])
    || coalesce(regexp_extract_all({_FULL_LOWER.format(x='abstract')}, {_WORDS}), []),
  ['quantum'])
ORDER BY score DESC NULLS LAST, record_id LIMIT 100
"""

MODEL_ROW_COUNTS_SQL = with_warehouse("""
SELECT * FROM (VALUES
  ('stage_works', (SELECT count(*) FROM stage)),
  ('build_dim_author', (SELECT count(*) FROM dim_author)),
  ('build_dim_organization', (SELECT count(*) FROM dim_org)),
  ('build_dim_entry_type', (SELECT count(*) FROM dim_entry_type)),
  ('build_fact_entry', (SELECT count(*) FROM fact)),
  ('build_bridge_entry_author', (SELECT count(*) FROM bridge_ea)),
  ('build_bridge_author_organization', (SELECT count(*) FROM bridge_ao)),
  ('load_target_entry', (SELECT count(*) FROM target_entry)),
  ('load_target_entry_author', (SELECT count(*) FROM target_ea)),
  ('load_target_author_organization', (SELECT count(*) FROM target_ao)),
  ('entry_details_view', (SELECT count(*) FROM details))) AS t(model, row_count)
""")

NESTED_AUTHOR_DIFF_SQL = """
WITH w AS (SELECT trim(lower(doi)) AS doi, record_id, fetched_at, authors FROM work_records
           WHERE doi IS NOT NULL),
ends AS (SELECT doi, arg_min(coalesce(authors, []), (fetched_at, record_id)) AS b,
                arg_max(coalesce(authors, []), (fetched_at, record_id)) AS a
         FROM w GROUP BY doi HAVING count(*) >= 2),
bs AS (SELECT doi, CAST(generate_subscripts(b, 1) AS INTEGER) AS position, unnest(b) AS x
       FROM ends),
af AS (SELECT doi, CAST(generate_subscripts(a, 1) AS INTEGER) AS position, unnest(a) AS x
       FROM ends),
j AS (SELECT coalesce(bs.doi, af.doi) AS doi, coalesce(bs.position, af.position) AS position,
        bs.x AS bx, af.x AS ax
      FROM bs FULL JOIN af ON bs.doi = af.doi AND bs.position = af.position)
SELECT doi, position,
  CASE WHEN bx IS NULL THEN '+++' WHEN ax IS NULL THEN '---' ELSE '->' END AS action,
  CASE WHEN bx IS NOT NULL THEN coalesce(bx.given, '') || ' ' || coalesce(bx.family, '') END
    AS before_name,
  CASE WHEN ax IS NOT NULL THEN coalesce(ax.given, '') || ' ' || coalesce(ax.family, '') END
    AS after_name
FROM j
WHERE bx IS NULL OR ax IS NULL
   OR bx.given IS DISTINCT FROM ax.given OR bx.family IS DISTINCT FROM ax.family
   OR bx.orcid IS DISTINCT FROM ax.orcid OR bx.sequence IS DISTINCT FROM ax.sequence
   OR list_transform(bx.affiliation, lambda y: y.name)
      IS DISTINCT FROM list_transform(ax.affiliation, lambda y: y.name)
"""


def _refresh_counts_sql() -> str:
    from quire.operators.checks_sql import CHECK_STATEMENTS
    raw = with_warehouse("SELECT count(*) FROM raw_works")
    checks = " UNION ALL ".join(
        f"SELECT '{n}', (SELECT count(*) FROM ({sql}))" for n, sql in CHECK_STATEMENTS.items())
    return (f"SELECT 'raw' AS name, ({raw}) AS rows "
            f"UNION ALL SELECT 'quarantine', (SELECT count(*) FROM ({QUARANTINE_SQL})) "
            f"UNION ALL SELECT model, row_count FROM ({MODEL_ROW_COUNTS_SQL}) "
            f"UNION ALL {checks}")


REFRESH_COUNTS_SQL = _refresh_counts_sql()
