"""Search and read queries over the denormalised read view.

Every query filters first and reduces with aggregates that combine map-side
(``min_by``, ``collect_set``, distinct counts), so a title shared by many works
never lands whole in one task; per-page work is done only for the titles of
the requested page, a set bounded by the page size.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.functions.dates import year_between
from quire.functions.text import contains_like, label_or_na, preview

# Columns of a faceted-search result row (head row values, then the author list).
SEARCH_COLUMNS = [
    "title", "entry_type_name", "doi", "publication_date", "publisher", "reference_count",
    "is_referenced_by_count", "organization_name", "container_title", "score", "volume",
    "issue", "language", "isbn", "page", "abstract", "citations", "cited_by", "author_name",
]

# Columns of a listing row.
LIST_COLUMNS = [
    "doi", "title", "author_name", "is_primary_author", "orcid", "publisher",
    "publication_date", "language", "score", "container_title", "page", "isbn",
    "reference_count", "is_referenced_by_count", "citations", "cited_by", "volume",
    "issue", "organization_name", "entry_type_name", "abstract",
]

DOI_URL_PREFIX = "https://doi.org/"


def _clean(text: str | None) -> str:
    return (text or "").strip()


@dataclass
class SearchFilters:
    """Search form parameters; blank texts and an empty or 'all' type list are unused."""
    title: str = ""
    author: str = ""
    doi: str = ""
    types: list[str] = field(default_factory=list)

    def predicates(self) -> list[Column]:
        preds = []
        if _clean(self.title):
            preds.append(contains_like(F.col("title"), _clean(self.title)))
        if _clean(self.author):
            preds.append(contains_like(F.col("author_name"), _clean(self.author)))
        if _clean(self.doi):
            preds.append(F.col("doi") == _clean(self.doi))
        types = [t for t in (self.types or [])]
        if types and "all" not in types:
            preds.append(F.col("entry_type_name").isin(types))
        return preds

    @property
    def used(self) -> bool:
        return bool(self.predicates())


def all_of(preds: list[Column]) -> Column:
    """Conjunction of the given predicates; true when there are none."""
    return reduce(lambda a, b: a & b, [F.coalesce(p, F.lit(False)) for p in preds], F.lit(True))


def nulls_last_key(*cols: str) -> Column:
    """A struct that orders ascending with nulls after values in every column."""
    parts = []
    for c in cols:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*parts)


def facet_totals(details: DataFrame) -> DataFrame:
    """Distinct titles per entry type over all rows, null type a group of its own."""
    return (details.groupBy("entry_type_name")
            .agg(F.count_distinct("title").alias("title_count"))
            .orderBy(F.col("entry_type_name").asc_nulls_last()))


def facet_totals_approx(details: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct titles per entry type (relative error ``rsd``)."""
    return (details.groupBy("entry_type_name")
            .agg(F.approx_count_distinct("title", rsd).cast("double")
                 .alias("title_count_estimate"))
            .orderBy(F.col("entry_type_name").asc_nulls_last()))


def search_matches(details: DataFrame, filters: SearchFilters) -> DataFrame:
    """Primary-author rows passing every used filter."""
    return details.where(F.col("is_primary_author") & all_of(filters.predicates()))


def filtered_facet_counts(details: DataFrame, filters: SearchFilters) -> DataFrame:
    """Facet badges: distinct titles per type among matches; all rows when no filter."""
    if not filters.used:
        return facet_totals(details)
    return facet_totals(search_matches(details, filters))


def facet_ratio(details: DataFrame, filters: SearchFilters) -> DataFrame:
    """Per type: total titles, titles the search keeps, their share, and the grand total."""
    totals = facet_totals(details).withColumnRenamed("title_count", "total")
    kept = filtered_facet_counts(details, filters).withColumnRenamed("title_count", "filtered")
    joined = totals.join(kept, totals["entry_type_name"].eqNullSafe(kept["entry_type_name"]),
                         "left").select(totals["entry_type_name"], "total",
                                        F.coalesce("filtered", F.lit(0)).alias("filtered"))
    grand = totals.agg(F.sum("total")).first()[0] or 0
    return (joined.select("entry_type_name", "total",
                          F.col("filtered").cast("bigint").alias("filtered"),
                          (F.col("filtered") / F.col("total")).alias("share"),
                          F.lit(grand).cast("bigint").alias("grand_total"))
            .orderBy(F.col("entry_type_name").asc_nulls_last()))


def search_heads(details: DataFrame, filters: SearchFilters) -> DataFrame:
    """One head row per matching title: the match with the smallest
    (entry_id, author_name, organization_name), nulls last."""
    matches = search_matches(details, filters)
    heads = matches.groupBy("title").agg(F.min_by(
        F.struct(*[c for c in SEARCH_COLUMNS if c != "title"]),
        nulls_last_key("entry_id", "author_name", "organization_name")).alias("h"))
    return heads.select("title", "h.*")


def _page(df: DataFrame, order: list[Column], page: int, n: int,
          extra: int = 0) -> DataFrame:
    """Rows of page ``page`` of size ``n`` (plus ``extra`` look-ahead rows): a
    top-k with offset, so no global sort of the input is needed."""
    return df.orderBy(*order).offset(page * n).limit(n + extra)


def rows_of_page(details: DataFrame, filters: SearchFilters, page: int, per_page: int,
                 extra: int = 0) -> DataFrame:
    """All view rows of the titles on one result page.

    The page's titles are found first, from narrow columns; as a filter they then
    reach the scans, so wide columns are read for these titles only.
    """
    titles = search_matches(details, filters).select("title").distinct()
    found = [r.title for r in _page(titles, [F.col("title").asc_nulls_last()],
                                    page, per_page, extra).collect()]
    on_page = F.col("title").isin([t for t in found if t is not None])
    return details.where(on_page | F.col("title").isNull() if None in found else on_page)


def author_details(rows: DataFrame) -> DataFrame:
    """Per title the distinct {name, orcid, is_primary} of its view rows, sorted by
    name, orcid, is_primary with nulls last."""
    keyed = F.struct(F.col("author_name").isNull().alias("n0"), F.col("author_name").alias("n"),
                     F.col("orcid").isNull().alias("o0"), F.col("orcid").alias("o"),
                     F.col("is_primary_author").isNull().alias("p0"),
                     F.col("is_primary_author").alias("p"))
    return rows.groupBy("title").agg(
        F.transform(F.sort_array(F.collect_set(keyed)),
                    lambda x: F.struct(x["n"].alias("name"), x["o"].alias("orcid"),
                                       x["p"].alias("is_primary")))
        .alias("author_details"))


def faceted_search(details: DataFrame, filters: SearchFilters, page: int = 0,
                   per_page: int = 10) -> DataFrame:
    """One page of titles matching the filters, each with all its authors."""
    rows = rows_of_page(details, filters, page, per_page)
    return (search_heads(rows, filters).join(author_details(rows), "title", "left")
            .select(*SEARCH_COLUMNS, "author_details")
            .orderBy(F.col("title").asc_nulls_last()))


def search_page(details: DataFrame, filters: SearchFilters, page: int = 0,
                per_page: int = 10) -> DataFrame:
    """A faceted-search page prepared for display, with paging flags.

    One row more than the page is fetched to know whether a next page exists.
    """
    heads = search_heads(rows_of_page(details, filters, page, per_page, extra=1), filters)
    w = Window.partitionBy(F.lit(1)).orderBy(F.col("title").asc_nulls_last())
    numbered = heads.withColumn("_pos", F.row_number().over(w)).withColumn(
        "_fetched", F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))))
    return (numbered.where(F.col("_pos") <= per_page).select(
        (F.col("_pos") + F.lit(page * per_page)).cast("bigint").alias("row_number"),
        "title",
        year_between(F.col("publication_date"), 1000, 3000).cast("int").alias("year"),
        preview(F.col("doi"), 30).alias("doi_label"),
        preview(F.col("title"), 200).alias("title_label"),
        preview(F.col("abstract"), 300).alias("abstract_label"),
        preview(F.col("organization_name"), 30).alias("organization_label"),
        F.when(F.col("publisher").isNull() | (F.col("publisher") == ""), F.lit("N/A"))
        .otherwise(F.col("publisher")).alias("publisher_label"),
        label_or_na(F.col("reference_count")).alias("reference_label"),
        label_or_na(F.col("is_referenced_by_count")).alias("cited_label"),
        F.concat(F.lit(DOI_URL_PREFIX), F.col("doi")).alias("doi_url"),
        F.lit(page > 0).alias("has_previous"),
        (F.col("_fetched") > per_page).alias("has_next"),
    ).orderBy("row_number"))


def known_citation_dois(details: DataFrame, page_rows: DataFrame) -> DataFrame:
    """DOIs of a result page plus its cited and citing DOIs held in the warehouse."""
    on_page = (page_rows.where(F.col("doi").isNotNull())
               .select(F.lower("doi").alias("doi"), F.lit(True).alias("on_page")))
    candidates = (page_rows.select(F.explode(F.concat(
        F.coalesce("citations", F.array().cast("array<string>")),
        F.coalesce("cited_by", F.array().cast("array<string>")))).alias("doi"))
        .where(F.col("doi").isNotNull() & (F.col("doi") != ""))
        .select(F.lower("doi").alias("doi")).distinct())
    held = details.select(F.lower("doi").alias("doi")).where(F.col("doi").isNotNull())
    known = (candidates.join(held, "doi", "left_semi")
             .select("doi", F.lit(False).alias("on_page")))
    return (on_page.unionByName(known).groupBy("doi")
            .agg(F.max("on_page").alias("on_page")))


def _has(c: Column, text: str) -> Column:
    return F.coalesce(contains_like(c, text), F.lit(False))


def list_entries(details: DataFrame, q: str = "", title: str = "", author: str = "",
                 page: int = 0, per_page: int = 10) -> DataFrame:
    """Listing: rows matching the general query, title and author; one row per
    (title, author_name); ordered, one page."""
    return _listing(details, q, title, author, page, per_page).select(*LIST_COLUMNS)


def _listing(details: DataFrame, q: str = "", title: str = "", author: str = "",
             page: int = 0, per_page: int = 10) -> DataFrame:
    preds = []
    if _clean(q):
        t = _clean(q)
        preds.append(_has(F.col("title"), t) | _has(F.col("author_name"), t)
                     | _has(F.col("publisher"), t))
    if _clean(title):
        preds.append(_has(F.col("title"), _clean(title)))
    if _clean(author):
        preds.append(_has(F.col("author_name"), _clean(author)))
    matches = details.where(all_of(preds))
    rest = [c for c in LIST_COLUMNS if c not in ("title", "author_name")]
    firsts = matches.groupBy("title", "author_name").agg(F.min_by(
        F.struct(*rest, "entry_id"), nulls_last_key("organization_name", "entry_id")).alias("h"))
    rows = firsts.select("title", "author_name", "h.*")
    order = [F.col(c).asc_nulls_last() for c in
             ("title", "author_name", "organization_name", "entry_id")]
    return _page(rows, order, page, per_page).select(*LIST_COLUMNS, "entry_id")


def ordered_listing(details: DataFrame, **kw) -> DataFrame:
    """``list_entries`` with its 1-based position on the page."""
    rows = _listing(details, **kw)
    w = Window.partitionBy(F.lit(1)).orderBy(
        *[F.col(c).asc_nulls_last() for c in
          ("title", "author_name", "organization_name", "entry_id")])
    return rows.withColumn("position", F.row_number().over(w).cast("int"))


def entries_as_json(details: DataFrame, **kw) -> DataFrame:
    """A listing page as JSON records, one object per row, with its position."""
    rows = ordered_listing(details, **kw)
    # every key is written, null values included
    return (rows.select("position", F.to_json(F.struct(*LIST_COLUMNS),
                                              {"ignoreNullFields": "false"}).alias("json"))
            .orderBy("position"))


def lookup_by_doi(details: DataFrame, doi: str) -> DataFrame:
    """Every read-view row of the work with this exact DOI."""
    return details.where(F.col("doi") == doi)


def recent_entries(entries: DataFrame, k: int = 10) -> DataFrame:
    """The k latest-published entries, ties by smaller entry_id."""
    order = [F.col("publication_date").desc_nulls_last(), F.col("entry_id").asc()]
    top = entries.orderBy(*order).limit(k).select("entry_id", "doi", "title",
                                                  "publication_date")
    w = Window.partitionBy(F.lit(1)).orderBy(*order)
    return (top.select(F.row_number().over(w).cast("int").alias("rank"), "entry_id", "doi",
                       "title", "publication_date").orderBy("rank"))
