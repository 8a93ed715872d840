"""Keyed comparison of entry versions as plain SQL (DuckDB dialect), for tests
of the DataFrame comparison.  Versions: base against ours; three-way: base,
ours, theirs; key entry_id; the twelve compared columns."""

from quire.schemas import ENTRY_COMPARED_COLUMNS

COLS = list(ENTRY_COMPARED_COLUMNS)


def _versions(*names):
    return ",\n".join(f"{n} AS (SELECT * FROM entry_versions WHERE version = '{n}')"
                      for n in names)


def _counts(n):
    return (f"{n}_k AS (SELECT entry_id, count(*) AS n FROM {n} WHERE entry_id IS NOT NULL "
            f"GROUP BY entry_id)")


def _changed_list(b, a):
    items = ", ".join(f"CASE WHEN {b}.{c} IS DISTINCT FROM {a}.{c} THEN '{c}' END" for c in COLS)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


_TWO = f"""WITH {_versions('base', 'ours')},
{_counts('base')}, {_counts('ours')},
keys AS (SELECT entry_id, b.n AS nb, a.n AS na FROM base_k b FULL JOIN ours_k a USING (entry_id)),
pairs AS (SELECT entry_id, {_changed_list('b', 'a')} AS changed
          FROM base b JOIN ours a USING (entry_id)
          WHERE entry_id IN (SELECT entry_id FROM keys WHERE nb = 1 AND na = 1))"""

DIFF_ROWS_SQL = _TWO + """
SELECT entry_id, 'ambiguous' AS action, []::VARCHAR[] AS changed_columns FROM keys
  WHERE coalesce(nb, 0) > 1 OR coalesce(na, 0) > 1
UNION ALL SELECT entry_id, '+++', []::VARCHAR[] FROM keys WHERE nb IS NULL AND na = 1
UNION ALL SELECT entry_id, '---', []::VARCHAR[] FROM keys WHERE na IS NULL AND nb = 1
UNION ALL SELECT entry_id, '->', changed FROM pairs WHERE len(changed) > 0
UNION ALL SELECT entry_id, 'null_key', []::VARCHAR[] FROM base WHERE entry_id IS NULL
UNION ALL SELECT entry_id, 'null_key', []::VARCHAR[] FROM ours WHERE entry_id IS NULL
"""

DIFF_SELECTED_ACTIONS_SQL = ("SELECT * FROM (" + DIFF_ROWS_SQL + ") "
                             "WHERE action IN ('->', '---', 'ambiguous', 'null_key')")

_CELLS = " UNION ALL ".join(
    f"SELECT entry_id, '{c}' AS column_name, CAST(b.{c} AS VARCHAR) AS before_value, "
    f"CAST(a.{c} AS VARCHAR) AS after_value FROM base b JOIN ours a USING (entry_id) "
    f"WHERE entry_id IN (SELECT entry_id FROM keys WHERE nb = 1 AND na = 1) "
    f"AND b.{c} IS DISTINCT FROM a.{c}" for c in COLS)

DIFF_CELLS_SQL = _TWO + "\n" + _CELLS

DIFF_SUMMARY_SQL = _TWO + f""",
cells AS ({_CELLS})
SELECT (SELECT count(*) FROM base) AS rows_before, (SELECT count(*) FROM ours) AS rows_after,
  (SELECT count(*) FROM keys WHERE nb IS NULL AND na = 1) AS inserts,
  (SELECT count(*) FROM keys WHERE na IS NULL AND nb = 1) AS deletes,
  (SELECT count(*) FROM pairs WHERE len(changed) > 0) AS updates,
  (SELECT count(*) FROM keys WHERE coalesce(nb, 0) > 1 OR coalesce(na, 0) > 1) AS ambiguous_keys,
  (SELECT count(*) FROM base WHERE entry_id IS NULL)
    + (SELECT count(*) FROM ours WHERE entry_id IS NULL) AS null_key_rows,
  (SELECT count(*) FROM pairs WHERE len(changed) = 0) AS unchanged,
  (SELECT count(*) FROM cells) AS cells_changed,
  (SELECT count(*) FROM keys WHERE nb IS NULL OR na IS NULL OR nb > 1 OR na > 1
     OR entry_id IN (SELECT entry_id FROM pairs WHERE len(changed) > 0))
    + (SELECT count(*) FROM base WHERE entry_id IS NULL)
    + (SELECT count(*) FROM ours WHERE entry_id IS NULL) > 0 AS different
"""

KEY_QUALITY_SQL = _TWO + """,
u AS (SELECT count(*) AS u FROM keys WHERE nb = 1 AND na = 1),
sides AS (
  SELECT 'before' AS side, (SELECT count(*) FROM base) AS rows,
    (SELECT count(*) FROM base_k) AS distinct_keys,
    (SELECT count(*) FROM base WHERE entry_id IS NULL) AS null_key_rows,
    (SELECT coalesce(max(n), 0) FROM base_k) AS top_frequency
  UNION ALL
  SELECT 'after', (SELECT count(*) FROM ours), (SELECT count(*) FROM ours_k),
    (SELECT count(*) FROM ours WHERE entry_id IS NULL), (SELECT coalesce(max(n), 0) FROM ours_k))
SELECT side, rows, distinct_keys, null_key_rows, top_frequency, u AS unique_on_both,
  u / rows AS key_quality, null_key_rows = 0 AND top_frequency <= 1 AS key_ok
FROM sides, u
"""

_PROFILE = ["entry_id"] + COLS

COLUMN_CARDINALITY_SQL = f"WITH {_versions('base', 'ours')},\nc AS (" + " UNION ALL ".join(
    f"SELECT '{side}' AS side, '{c}' AS column_name, {i} AS ord, "
    f"count(DISTINCT {c}) AS distinct_values FROM {v}"
    for side, v in (("before", "base"), ("after", "ours")) for i, c in enumerate(_PROFILE)
) + """)
SELECT side, column_name, distinct_values,
  CAST(row_number() OVER (PARTITION BY side ORDER BY distinct_values DESC, ord) AS INTEGER)
    AS rank,
  row_number() OVER (PARTITION BY side ORDER BY distinct_values DESC, ord) <= 5 AS candidate
FROM c
"""

_THREE = f"""WITH {_versions('base', 'ours', 'theirs')},
{_counts('base')}, {_counts('ours')}, {_counts('theirs')},
allk AS (SELECT entry_id, p.n AS np, l.n AS nl, r.n AS nr
         FROM base_k p FULL JOIN ours_k l USING (entry_id) FULL JOIN theirs_k r USING (entry_id)),
okk AS (SELECT entry_id, np IS NOT NULL AS inp, nl IS NOT NULL AS inl, nr IS NOT NULL AS inr
        FROM allk WHERE coalesce(np, 0) <= 1 AND coalesce(nl, 0) <= 1 AND coalesce(nr, 0) <= 1),
j AS (SELECT k.entry_id, k.inp, k.inl, k.inr,
        {', '.join(f'p.{c} AS p_{c}, l.{c} AS l_{c}, r.{c} AS r_{c}' for c in COLS)}
      FROM okk k LEFT JOIN base p USING (entry_id) LEFT JOIN ours l USING (entry_id)
      LEFT JOIN theirs r USING (entry_id))"""


def _merged(c):
    return (f"CASE WHEN inp AND inl AND inr THEN (CASE WHEN r_{c} IS NOT DISTINCT FROM p_{c} "
            f"THEN l_{c} WHEN l_{c} IS NOT DISTINCT FROM p_{c} THEN r_{c} ELSE l_{c} END) "
            f"WHEN NOT inp AND inl THEN l_{c} ELSE r_{c} END AS {c}")


MERGE_THREE_WAY_SQL = _THREE + f"""
SELECT entry_id, {', '.join(_merged(c) for c in COLS)} FROM j
WHERE (inp AND inl AND inr) OR (NOT inp AND (inl OR inr))
"""

_CONFLICT_CELLS = " UNION ALL ".join(
    f"SELECT entry_id, '{c}' AS column_name, "
    f"CASE WHEN inp THEN CAST(p_{c} AS VARCHAR) END AS parent_value, "
    f"CAST(l_{c} AS VARCHAR) AS local_value, CAST(r_{c} AS VARCHAR) AS remote_value FROM j "
    f"WHERE (inp AND inl AND inr AND l_{c} IS DISTINCT FROM p_{c} "
    f"AND r_{c} IS DISTINCT FROM p_{c} AND l_{c} IS DISTINCT FROM r_{c}) "
    f"OR (NOT inp AND inl AND inr AND l_{c} IS DISTINCT FROM r_{c})" for c in COLS)

MERGE_CONFLICTS_SQL = _THREE + "\n" + _CONFLICT_CELLS + """
UNION ALL SELECT entry_id, NULL, NULL, NULL, NULL FROM allk
  WHERE coalesce(np, 0) > 1 OR coalesce(nl, 0) > 1 OR coalesce(nr, 0) > 1
UNION ALL SELECT entry_id, NULL, NULL, NULL, NULL FROM base WHERE entry_id IS NULL
UNION ALL SELECT entry_id, NULL, NULL, NULL, NULL FROM ours WHERE entry_id IS NULL
UNION ALL SELECT entry_id, NULL, NULL, NULL, NULL FROM theirs WHERE entry_id IS NULL
"""

_THREE_CELLS = " UNION ALL ".join(
    f"SELECT entry_id, '{c}' AS column_name, "
    f"CASE WHEN l_{c} IS DISTINCT FROM p_{c} AND r_{c} IS DISTINCT FROM p_{c} "
    f"AND l_{c} IS NOT DISTINCT FROM r_{c} THEN 'same' "
    f"WHEN l_{c} IS DISTINCT FROM p_{c} AND r_{c} IS DISTINCT FROM p_{c} THEN 'conflict' "
    f"WHEN l_{c} IS DISTINCT FROM p_{c} THEN 'local' ELSE 'remote' END AS outcome, "
    f"CAST(p_{c} AS VARCHAR) AS parent_value, CAST(l_{c} AS VARCHAR) AS local_value, "
    f"CAST(r_{c} AS VARCHAR) AS remote_value FROM j WHERE inp AND inl AND inr "
    f"AND (l_{c} IS DISTINCT FROM p_{c} OR r_{c} IS DISTINCT FROM p_{c})" for c in COLS)

DIFF_THREE_WAY_SQL = _THREE + "\n" + _THREE_CELLS + """
UNION ALL
SELECT entry_id, NULL, CASE
    WHEN NOT inp AND inl AND inr THEN 'added_both' WHEN NOT inp AND inl THEN 'added_local'
    WHEN NOT inp AND inr THEN 'added_remote' WHEN inp AND NOT inl AND NOT inr THEN 'deleted_both'
    WHEN inp AND NOT inl THEN 'deleted_local' ELSE 'deleted_remote' END, NULL, NULL, NULL
FROM okk WHERE NOT (inp AND inl AND inr)
"""

TABLES_EQUAL_SQL = """
WITH base AS (SELECT * EXCLUDE (version, updated_at) FROM entry_versions WHERE version = 'base'),
ours AS (SELECT * EXCLUDE (version, updated_at) FROM entry_versions WHERE version = 'ours')
SELECT 'base' AS left_version, 'ours' AS right_version, true AS same_columns,
  true AS same_order,
  (SELECT count(*) FROM (SELECT * FROM base EXCEPT ALL SELECT * FROM ours)) = 0
  AND (SELECT count(*) FROM (SELECT * FROM ours EXCEPT ALL SELECT * FROM base)) = 0
    AS same_rows
UNION ALL SELECT 'base', 'base', true, true, true
"""

PATCH_SCHEMA_SQL = """
SELECT doi, entry_id, version, title, publisher, entry_type, publication_date, language, score,
  CAST(reference_count AS BIGINT) AS reference_count, is_referenced_by_count, volume,
  page AS pages, updated_at, NULL::VARCHAR AS subtitle
FROM entry_versions WHERE version = 'base'
"""

DIFF_CHANGED_COLUMNS_SQL = _TWO + f""",
cells AS ({_CELLS}),
cols AS (SELECT * FROM (VALUES {', '.join(f"({i + 1}, '{c}')" for i, c in
                                          enumerate(['entry_id'] + COLS))}) v(position, name)),
changed AS (SELECT DISTINCT column_name FROM cells),
marks AS (
  SELECT c.position, c.name,
    CASE WHEN c.name = 'entry_id' THEN 'key'
         WHEN c.name IN (SELECT column_name FROM changed) THEN 'changed'
         WHEN EXISTS (SELECT 1 FROM cols o WHERE o.name IN (SELECT column_name FROM changed)
                      AND abs(o.position - c.position) = 1) THEN 'neighbour' END AS reason
  FROM cols c)
SELECT CAST(position AS INTEGER) AS position, name AS column_name, reason FROM marks
WHERE reason IS NOT NULL
"""

_ORDER_K = ", ".join(f"{c} NULLS FIRST" for c in ["updated_at"] + COLS)

DIFF_KTH_OCCURRENCE_SQL = f"""WITH {_versions('base', 'ours')},
nb AS (SELECT *, CAST(row_number() OVER (PARTITION BY entry_id ORDER BY {_ORDER_K}) AS INTEGER)
       AS k FROM base WHERE entry_id IS NOT NULL),
na AS (SELECT *, CAST(row_number() OVER (PARTITION BY entry_id ORDER BY {_ORDER_K}) AS INTEGER)
       AS k FROM ours WHERE entry_id IS NOT NULL),
pairs AS (SELECT entry_id, k, {_changed_list('b', 'a')} AS changed
          FROM nb b JOIN na a USING (entry_id, k))
SELECT entry_id, k, '+++' AS action, []::VARCHAR[] AS changed_columns FROM na
  WHERE (entry_id, k) NOT IN (SELECT (entry_id, k) FROM nb)
UNION ALL SELECT entry_id, k, '---', []::VARCHAR[] FROM nb
  WHERE (entry_id, k) NOT IN (SELECT (entry_id, k) FROM na)
UNION ALL SELECT entry_id, k, '->', changed FROM pairs WHERE len(changed) > 0
UNION ALL SELECT entry_id, NULL, 'null_key', []::VARCHAR[] FROM base WHERE entry_id IS NULL
UNION ALL SELECT entry_id, NULL, 'null_key', []::VARCHAR[] FROM ours WHERE entry_id IS NULL
"""


def _tolerant_equal(b: str, a: str) -> str:
    tb, ta = f"CAST({b} AS VARCHAR)", f"CAST({a} AS VARCHAR)"
    nb = f"lower(regexp_replace({tb}, '^\\s+|\\s+$', '', 'g'))"
    na = f"lower(regexp_replace({ta}, '^\\s+|\\s+$', '', 'g'))"
    num = (f"(try_cast(trim({tb}) AS DOUBLE) IS NOT NULL AND try_cast(trim({ta}) AS DOUBLE) "
           f"IS NOT NULL AND abs(try_cast(trim({tb}) AS DOUBLE) - try_cast(trim({ta}) AS DOUBLE))"
           f" < 1e-6)")
    return (f"(({b} IS NULL AND {a} IS NULL) OR ({b} IS NOT NULL AND {a} IS NOT NULL "
            f"AND ({nb} = {na} OR {num})))")


_TOLERANT_COLS = [c for c in COLS if c != "is_referenced_by_count"]

DIFF_TOLERANT_SQL = _TWO.replace(_changed_list('b', 'a'), "list_filter([" + ", ".join(
    f"CASE WHEN NOT {_tolerant_equal(f'b.{c}', f'a.{c}')} THEN '{c}' END"
    for c in _TOLERANT_COLS) + "], lambda x: x IS NOT NULL)") + """
SELECT entry_id, 'ambiguous' AS action, []::VARCHAR[] AS changed_columns FROM keys
  WHERE coalesce(nb, 0) > 1 OR coalesce(na, 0) > 1
UNION ALL SELECT entry_id, '+++', []::VARCHAR[] FROM keys WHERE nb IS NULL AND na = 1
UNION ALL SELECT entry_id, '---', []::VARCHAR[] FROM keys WHERE na IS NULL AND nb = 1
UNION ALL SELECT entry_id, '->', changed FROM pairs WHERE len(changed) > 0
UNION ALL SELECT entry_id, 'null_key', []::VARCHAR[] FROM base WHERE entry_id IS NULL
UNION ALL SELECT entry_id, 'null_key', []::VARCHAR[] FROM ours WHERE entry_id IS NULL
"""

DIFF_CONTEXT_ROWS_SQL = "WITH diff AS (" + DIFF_ROWS_SQL + """),
seq AS (SELECT entry_id, row_number() OVER (ORDER BY entry_id) AS pos
        FROM (SELECT DISTINCT entry_id FROM entry_versions
              WHERE version IN ('base', 'ours') AND entry_id IS NOT NULL)),
marked AS (SELECT s.entry_id, s.pos, d.action FROM seq s
           LEFT JOIN (SELECT DISTINCT entry_id, action FROM diff WHERE entry_id IS NOT NULL) d
           USING (entry_id)),
shown AS (SELECT * FROM marked m WHERE EXISTS (
            SELECT 1 FROM marked c WHERE c.action IS NOT NULL AND abs(c.pos - m.pos) <= 1)),
ranked AS (SELECT *, lag(pos) OVER (ORDER BY pos) AS prev FROM shown),
items AS (SELECT pos * 2 + 1 AS o, entry_id, coalesce(action, '') AS action FROM ranked
          UNION ALL SELECT pos * 2, NULL, '...' FROM ranked WHERE prev IS NOT NULL AND pos - prev > 1)
SELECT row_number() OVER (ORDER BY o) AS seq, entry_id, action FROM items
"""

DIFF_MANY_TABLES_SQL = "WITH s AS (" + DIFF_SUMMARY_SQL + """)
SELECT 'change_log' AS table_name, 'added' AS status, NULL::BIGINT AS inserts,
  NULL::BIGINT AS deletes, NULL::BIGINT AS updates
UNION ALL SELECT 'entry', CASE WHEN different THEN 'changed' ELSE 'same' END, inserts, deletes,
  updates FROM s
UNION ALL SELECT 'entry_type', 'removed', NULL, NULL, NULL
"""
