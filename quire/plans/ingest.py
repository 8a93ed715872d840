"""Landing: work documents become raw rows; rejects go to quarantine.

Raw rows keep the delivered values with defaults applied ('Unknown' title,
publisher and type), a date text built from the delivered date parts,
normalised author structs, the DOIs the work references and the DOIs that cite
it according to the citation index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire import schemas
from quire.functions.dates import empty_date_parts, in_partition_range, issued_text, safe_date
from quire.functions.text import WORD, full_name

UNKNOWN = "Unknown"

RAW_COLUMNS = [
    "id", "doi", "title", "publisher", "type", "score", "issued", "container_title",
    "page", "isbn", "reference_count", "is_referenced_by_count", "citations",
    "cited_by", "volume", "issue", "language", "publication_date", "authors",
    "abstract", "raw_data",
]

# Timestamps inside the delivered document keep their microseconds.
RAW_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Quarantine reasons, in the order they are tested.
REJECT_REASONS = ["empty_title", "empty_date_parts", "invalid_date", "missing_date",
                  "date_out_of_range"]


def _non_empty_or_null(arr: Column) -> Column:
    return F.when(F.size(arr) > 0, arr)


def normalise_authors(authors: Column) -> Column:
    """Delivered author structs to {name, orcid, affiliations}; a null list gives []."""
    def one(a):
        names = F.filter(F.transform(a["affiliation"], lambda x: x["name"]),
                         lambda n: n.isNotNull() & (n != ""))
        return F.struct(full_name(a["given"], a["family"], UNKNOWN).alias("name"),
                        a["orcid"].alias("orcid"),
                        _non_empty_or_null(names).alias("affiliations"))
    return F.coalesce(F.transform(authors, one),
                      F.array().cast(schemas.RAW_AUTHORS)).cast(schemas.RAW_AUTHORS)


def reference_dois(references: Column) -> Column:
    """Non-empty DOIs of the reference list, in order; null when none."""
    dois = F.filter(F.transform(references, lambda r: r["doi"]),
                    lambda d: d.isNotNull() & (d != ""))
    return _non_empty_or_null(dois)


def citing_dois(citation_links: DataFrame) -> DataFrame:
    """Per lower-cased cited DOI, the sorted distinct lower-cased citing DOIs.

    One aggregation: ``collect_set`` builds partial sets map-side, so repeated
    and re-fetched links of a heavily cited work are merged before the shuffle.
    """
    pairs = (citation_links
             .select(F.lower("cited").alias("cited_key"), F.lower("citing").alias("citing"))
             .where(F.col("citing").isNotNull() & F.col("cited_key").isNotNull()))
    return pairs.groupBy("cited_key").agg(
        F.array_sort(F.collect_set("citing")).alias("cited_by"))


def reject_reason(works: DataFrame) -> Column:
    """First failing reason of a delivered work, or null when it loads."""
    text = issued_text(F.col("issued.date_parts"))
    d = safe_date(text)
    return (F.when(F.coalesce(F.size("title") == 0, F.lit(False)), F.lit("empty_title"))
            .when(empty_date_parts(F.col("issued.date_parts")), F.lit("empty_date_parts"))
            .when(text.isNotNull() & d.isNull(), F.lit("invalid_date"))
            .when(text.isNull(), F.lit("missing_date"))
            .when(~in_partition_range(d), F.lit("date_out_of_range")))


def is_loadable(works: DataFrame) -> Column:
    """Rows that become raw rows: everything but an empty title or empty date parts."""
    return ~(F.coalesce(F.size("title") == 0, F.lit(False))
             | empty_date_parts(F.col("issued.date_parts")))


def quarantine(works: DataFrame) -> DataFrame:
    """Delivered works that cannot become entries, with their first failing reason."""
    return (works.select("record_id", "doi", reject_reason(works).alias("reason"))
            .where(F.col("reason").isNotNull()))


def split_valid(works: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that load, rejected rows with a reason); loading goes on without the rejects."""
    return works.where(is_loadable(works)), quarantine(works)


def load_raw_works(works: DataFrame, citation_links: DataFrame | None = None,
                   citing: DataFrame | None = None) -> DataFrame:
    """Landed work documents to raw rows (rejects removed).

    Citing DOIs come from ``citation_links``, or from ``citing`` when the
    per-DOI lists (``citing_dois``) were already built, as a stream does once
    for all its micro-batches."""
    delivered = list(works.columns)
    base = works.where(is_loadable(works)).select(
        F.col("record_id").alias("id"),
        "doi",
        F.when(F.col("title").isNull(), F.lit(UNKNOWN))
        .otherwise(F.get("title", 0)).alias("title"),
        F.coalesce("publisher", F.lit(UNKNOWN)).alias("publisher"),
        F.coalesce("work_type", F.lit(UNKNOWN)).alias("type"),
        "score",
        issued_text(F.col("issued.date_parts")).alias("issued"),
        F.get("container_title", 0).alias("container_title"),
        "page",
        F.coalesce("isbn", F.array().cast("array<string>")).alias("isbn"),
        "reference_count", "is_referenced_by_count",
        reference_dois(F.col("references")).alias("citations"),
        "volume", "issue", "language",
        F.lit(None).cast("date").alias("publication_date"),
        normalise_authors(F.col("authors")).alias("authors"),
        "abstract",
        F.to_json(F.struct(*delivered), {"timestampFormat": RAW_TIMESTAMP_FORMAT})
        .alias("raw_data"),
    )
    cited = citing if citing is not None else citing_dois(citation_links)
    joined = base.join(cited, F.lower(base["doi"]) == cited["cited_key"], "left")
    return joined.select(*[F.col(c) for c in RAW_COLUMNS])


def preview(raw: DataFrame, n: int = 5) -> DataFrame:
    """The first n raw rows by id: title, author names, DOI, publisher, date text."""
    return (raw.orderBy("id").limit(n)
            .select("id", "title",
                    F.array_join(F.transform("authors", lambda a: a["name"]), ", ")
                    .alias("authors"),
                    "doi", "publisher", "issued"))


def extract_search_scoped(works: DataFrame, query: str, rows: int,
                          author: str | None = None) -> DataFrame:
    """Works a metadata search returns: every query word among the words of the
    first title or the abstract, optional author text, top ``rows`` by score."""
    import regex
    qwords = sorted(set(regex.findall(r"[\p{L}\p{N}]+", (query or "").lower())))
    df = works
    if qwords:
        text_words = F.array_union(
            F.coalesce(F.regexp_extract_all(F.lower(F.get("title", 0)), F.lit(WORD), 0),
                       F.array().cast("array<string>")),
            F.coalesce(F.regexp_extract_all(F.lower("abstract"), F.lit(WORD), 0),
                       F.array().cast("array<string>")))
        df = df.where(F.forall(F.array(*[F.lit(w) for w in qwords]),
                               lambda w: F.array_contains(text_words, w)))
    if author:
        names = F.transform("authors", lambda a: F.lower(F.concat(
            F.coalesce(a["given"], F.lit("")), F.lit(" "), F.coalesce(a["family"], F.lit("")))))
        df = df.where(F.coalesce(F.exists(names, lambda n: n.contains(author.lower())),
                                 F.lit(False)))
    return (df.orderBy(F.col("score").desc_nulls_last(), F.col("record_id").asc())
            .limit(rows)
            .select("record_id", "doi", F.get("title", 0).alias("title"), "score"))
