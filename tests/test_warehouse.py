"""Warehouse models, search, text index and checks against brute-force pandas
versions over the small tables and the odd copy (nulls, repeats)."""

import regex
import pytest
from pyspark.sql import functions as F

from quire.operators import checks, search, text_index
from quire.plans import ingest, models
from quire.sources.tables import TableSource

AS_OF = "2025-07-06 00:00:00"


def build(spark, folder):
    src = TableSource(spark, folder)
    raw = ingest.load_raw_works(src.work_records(), src.citation_links())
    return models.Models(raw, src.entry_types(), AS_OF)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def m(request, spark, data_root):
    return build(spark, f"{data_root}/{request.param}")


@pytest.fixture(scope="module")
def details_pd(m):
    return m.entry_details.toPandas()


def test_keys_unique_and_bridges(m):
    for df, key in [(m.dim_author, ["author_id"]), (m.dim_organization, ["id"]),
                    (m.fact_entry, ["entry_id"]), (m.target_entry_author, ["entry_id", "author_id"]),
                    (m.dim_entry_type, ["entry_type_id"])]:
        assert df.groupBy(*key).count().where("count > 1").count() == 0
    again = models.dim_entry_type(m.stage, m.dim_entry_type)
    assert again.count() == m.dim_entry_type.count()
    firsts = m.target_entry_author.where("is_primary_author").groupBy("entry_id").count()
    assert firsts.where("count > 1").count() == 0


def test_details_cardinality(m, details_pd):
    entries = m.target_entry.select("entry_id").toPandas()
    ea = m.target_entry_author.select("entry_id", "author_id").toPandas()
    ao = m.target_author_organization.select("author_id", "organization_id").toPandas()
    j = entries.merge(ea, on="entry_id", how="left").merge(ao, on="author_id", how="left")
    assert len(j) == len(details_pd)


def test_facet_totals(m, details_pd):
    got = {r.entry_type_name: r.title_count for r in search.facet_totals(m.entry_details).collect()}
    want = details_pd.dropna(subset=["title"]).groupby("entry_type_name", dropna=False)[
        "title"].nunique()
    want = {(None if k != k else k): v for k, v in want.items()}
    for k in set(details_pd["entry_type_name"].where(details_pd["entry_type_name"].notna(), None)):
        want.setdefault(k, 0)
    assert got == want


def _like(value, text):
    if value is None:
        return False
    pat = "^" + "".join(".*" if ch == "%" else "." if ch == "_" else regex.escape(ch)
                        for ch in "%" + text.lower() + "%") + "$"
    return regex.match(pat, value.lower(), flags=regex.S) is not None


def test_faceted_search_brute_force(m, details_pd):
    f = search.SearchFilters(title="a")
    got = search.faceted_search(m.entry_details, f, page=0, per_page=5).collect()
    rows = [r for r in details_pd.to_dict("records")
            if r["is_primary_author"] is True and _like(r["title"], "a")]
    titles = sorted({r["title"] for r in rows})[:5]
    assert [r.title for r in got] == titles
    for r in got:
        cands = [x for x in rows if x["title"] == r.title]
        key = lambda x: (x["entry_id"], x["author_name"] is None, x["author_name"] or "",
                         x["organization_name"] is None, x["organization_name"] or "")
        head = min(cands, key=key)
        assert (r.doi, r.author_name) == (head["doi"], head["author_name"])
        authors = {(x["author_name"], x["orcid"], x["is_primary_author"])
                   for x in details_pd.to_dict("records") if x["title"] == r.title}
        assert {(a.name, a.orcid, a.is_primary) for a in r.author_details} == authors


def test_list_entries_and_json(m, details_pd):
    got = search.list_entries(m.entry_details, q="e", page=0).collect()
    rows = [r for r in details_pd.to_dict("records")
            if _like(r["title"], "e") or _like(r["author_name"], "e") or _like(r["publisher"], "e")]
    groups = {}
    for r in rows:
        k = (r["title"], r["author_name"])
        cur = groups.get(k)
        key = (r["organization_name"] is None, r["organization_name"] or "", r["entry_id"])
        if cur is None or key < cur[0]:
            groups[k] = (key, r)
    order = sorted(groups.values(), key=lambda kv: (
        kv[1]["title"], kv[1]["author_name"] is None, kv[1]["author_name"] or "", kv[0]))
    assert [(r.title, r.author_name, r.doi) for r in got] == [
        (v[1]["title"], v[1]["author_name"], v[1]["doi"]) for v in order[:10]]
    js = search.entries_as_json(m.entry_details, q="e").collect()
    assert [j.position for j in js] == list(range(1, len(got) + 1))


def test_term_and_substring_search(m):
    entries = m.target_entry
    tokens = text_index.token_index(entries)
    pdf = entries.select("entry_id", "title", "abstract").toPandas()
    for query in ["data", "quantum energy", "the of"]:
        words = set(regex.findall(r"[\p{L}\p{N}]+", query.lower()))
        want = {r["entry_id"] for r in pdf.to_dict("records")
                if words <= set(regex.findall(r"[\p{L}\p{N}]+",
                                              f"{r['title'] or ''} {r['abstract'] or ''}".lower()))}
        got = {r.entry_id for r in text_index.term_search(tokens, entries, query).collect()}
        assert got == want
    texts = text_index.searchable_texts(entries, m.dim_author)
    grams = text_index.trigram_table(texts)
    for pattern in ["lun", "an", "Ion ", "xyzzy"]:
        scan = {(r.kind, r.id) for r in text_index.substring_search(texts, pattern).collect()}
        indexed = {(r.kind, r.id) for r in
                   text_index.substring_search(texts, pattern, grams).collect()}
        assert scan == indexed


def test_checks_find_seeded_violations(spark):
    # made-up ORCIDs, DOIs and keys, one violation seeded per check
    authors = spark.createDataFrame(
        [(1, "https://orcid.org/0000-0001-2345-678X"), (2, "0000-0001-2345-6789"),
         (3, "0000-0001-2345-678x"), (4, "orcid.org/0000-0001-2345-6789"), (5, None),
         (6, " 0000-0001-2345-6789")], "author_id bigint, orcid string")
    assert {r.author_id for r in checks.check_orcid_format(authors).collect()} == {3, 4, 6}
    entries = spark.createDataFrame(
        [(1, "10.1/a", "2020-01-01"), (2, "unknown", "1899-12-31"), (3, " 10.1/b", "2026-07-07"),
         (4, None, "2026-07-06")], "entry_id bigint, doi string, publication_date string") \
        .withColumn("publication_date", F.col("publication_date").cast("date"))
    assert {r.entry_id for r in checks.check_doi_format(entries).collect()} == {3}
    assert {r.entry_id for r in checks.check_date_range(entries, "2025-07-06").collect()} == {2, 3}
    ea = spark.createDataFrame([(1, 10, True), (2, 11, False), (2, 12, False), (9, 10, True)],
                               "entry_id bigint, author_id bigint, is_primary_author boolean")
    assert {r.entry_id for r in checks.check_primary_author(entries, ea).collect()} == {2}
    fk = checks.check_foreign_keys([("entry_author.entry_id", ea, "entry_id", entries,
                                     "entry_id")]).collect()
    assert [(r.child_value, r.child_rows) for r in fk] == [(9, 1)]
    pk = checks.check_primary_keys([("t", ea, ["entry_id"])]).collect()
    assert [(r.key_value, r.occurrences) for r in pk] == [("2", 2)]
    nn = checks.check_not_null([("t", entries, ["entry_id", "doi"])]).collect()
    assert [(r.column_name, r.null_rows) for r in nn] == [("doi", 1)]


def test_json_records_parse_back_to_listing_rows(m):
    import json
    rows = search.list_entries(m.entry_details, q="e", page=0).collect()
    records = search.entries_as_json(m.entry_details, q="e").orderBy("position").collect()
    assert len(rows) == len(records)
    for row, rec in zip(rows, records):
        obj = json.loads(rec.json)
        assert set(obj) == set(search.LIST_COLUMNS)
        for c in search.LIST_COLUMNS:
            v = row[c]
            if hasattr(v, "isoformat"):
                v = v.isoformat()
            assert obj[c] == v, c
