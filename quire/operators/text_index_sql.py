"""Text search structures as plain SQL (DuckDB dialect) for tests."""

from quire.plans.warehouse_sql import WAREHOUSE_CTES, with_warehouse

# Full Unicode lower-casing maps capital I with dot above (U+0130) to 'i' followed by
# a combining dot (U+0307), which is not a letter and so ends a word.
_TEXT = ("lower(replace(coalesce(title, '') || ' ' || coalesce(abstract, ''), "
         "chr(304), 'i' || chr(775)))")
_WORDS = f"regexp_extract_all({_TEXT}, '[\\p{{L}}\\p{{N}}]+')"

TOKEN_INDEX_SQL = with_warehouse(
    f"SELECT entry_id, CAST(generate_subscripts(w, 1) AS INTEGER) AS position, unnest(w) AS term "
    f"FROM (SELECT entry_id, {_WORDS} AS w FROM target_entry)")

TERM_SEARCH_SQL = with_warehouse(
    f"SELECT entry_id, doi, title FROM target_entry "
    f"WHERE list_has_all({_WORDS}, ['quantum', 'energy'])")

SUBSTRING_SEARCH_SQL = with_warehouse(
    "SELECT 'title' AS kind, entry_id AS id, title AS text FROM target_entry "
    "WHERE contains(lower(title), 'lun') UNION ALL "
    "SELECT 'author', author_id, name FROM dim_author WHERE contains(lower(name), 'lun')")

INVERTED_INDEX_SQL = with_warehouse(
    f"SELECT term, entry_id, list(position ORDER BY position) AS positions, "
    f"CAST(count(*) AS INTEGER) AS term_frequency FROM ("
    f"SELECT entry_id, CAST(generate_subscripts(w, 1) AS INTEGER) AS position, unnest(w) AS term "
    f"FROM (SELECT entry_id, {_WORDS} AS w FROM target_entry)) GROUP BY term, entry_id")

_LOWER_TEXT = "lower(replace({x}, chr(304), 'i' || chr(775)))"

TRIGRAM_TABLE_SQL = "WITH " + WAREHOUSE_CTES.strip() + f""",
texts AS (SELECT 'title' AS kind, entry_id AS id, {_LOWER_TEXT.format(x='title')} AS t
            FROM target_entry
            UNION ALL SELECT 'author', author_id, {_LOWER_TEXT.format(x='name')} FROM dim_author)
SELECT DISTINCT kind, id, substr(t, i, 3) AS trigram
FROM texts, range(1, CAST(length(t) - 1 AS BIGINT)) AS r(i)
WHERE length(t) >= 3
"""
