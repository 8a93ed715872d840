"""Warehouse models, each a DataFrame transformation of the layer below.

raw -> stage (view) -> dimensions (author, organisation, entry type), fact
(entry), bridges (entry-author, author-organisation) -> target tables -> the
denormalised read view.  Keys are stable surrogate keys, so rebuilding a model
gives the same ids and loads can be repeated.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.dates import in_partition_range, partition_label, safe_date
from quire.functions.keys import array_part, surrogate_key
from quire.functions.text import clean_org_name, strip_markup, trim_spaces
from quire.operators.joins import dense_ids

UNKNOWN_DOI = "unknown"

STAGE_COLUMNS = [
    "id", "doi", "title", "publisher", "type", "publication_date", "language", "authors",
    "score", "container_title", "page", "isbn", "reference_count",
    "is_referenced_by_count", "citations", "cited_by", "volume", "issue", "abstract",
    "raw_data",
]

FACT_COLUMNS = [
    "entry_id", "source_id", "doi", "title", "publisher", "type", "publication_date",
    "language", "authors", "score", "container_title", "page", "isbn", "reference_count",
    "is_referenced_by_count", "citations", "cited_by", "volume", "issue", "abstract",
    "raw_data", "updated_at",
]

TARGET_ENTRY_COLUMNS = [
    "entry_id", "source_id", "doi", "title", "publisher", "type", "entry_type_id",
    "publication_date", "language", "score", "container_title", "page", "isbn",
    "reference_count", "is_referenced_by_count", "citations", "cited_by", "volume",
    "issue", "abstract", "raw_data", "updated_at", "pub_year",
]

DETAILS_COLUMNS = [
    "entry_id", "doi", "title", "author_id", "author_name", "is_primary_author", "orcid",
    "publisher", "publication_date", "language", "score", "container_title", "page",
    "isbn", "reference_count", "is_referenced_by_count", "citations", "cited_by",
    "volume", "issue", "organization_name", "entry_type_name", "abstract",
]


def as_of_literal(as_of) -> Column:
    """The run time stamp: passed in so that rebuilt output is repeatable."""
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of)
    return F.lit(as_of).cast("timestamp")


def stage_works(raw: DataFrame) -> DataFrame:
    """Clean raw rows: lower-case DOI ('unknown' when missing), type and language;
    trimmed title and publisher; the date text read as a date (null when invalid)."""
    return raw.where(F.col("title").isNotNull()).select(
        "id",
        F.coalesce(F.lower("doi"), F.lit(UNKNOWN_DOI)).alias("doi"),
        trim_spaces(F.col("title")).alias("title"),
        trim_spaces(F.col("publisher")).alias("publisher"),
        F.lower("type").alias("type"),
        safe_date(F.col("issued")).alias("publication_date"),
        F.lower("language").alias("language"),
        *STAGE_COLUMNS[7:],
    )


def _author_elements(stage: DataFrame) -> DataFrame:
    a = F.col("a")
    return stage.select(F.explode("authors").alias("a")).select(
        strip_markup(a["name"]).alias("name"), a["orcid"].alias("orcid"),
        a["affiliations"].alias("affiliations"))


def author_key(name: Column, orcid: Column, affiliations: Column) -> Column:
    return surrogate_key(name, orcid, array_part(affiliations))


def dim_author(stage: DataFrame, as_of) -> DataFrame:
    """One keyed row per distinct (cleaned name, orcid, affiliation list)."""
    authors = _author_elements(stage).where(F.col("name").isNotNull()).distinct()
    return authors.select(
        author_key(F.col("name"), F.col("orcid"), F.col("affiliations")).alias("author_id"),
        "name", "orcid", F.col("affiliations").alias("organizations"),
        as_of_literal(as_of).alias("updated_at"))


def dim_organization(stage: DataFrame, as_of) -> DataFrame:
    """One keyed row per distinct cleaned affiliation name (not empty, not 'null')."""
    names = (stage.select(F.explode("authors").alias("a"))
             .where(F.col("a.name").isNotNull())
             .select(F.explode("a.affiliations").alias("x"))
             .select(clean_org_name(F.col("x")).alias("name"))
             .where(~F.col("name").isin("", "null"))
             .distinct())
    blank = F.lit(None).cast("string")
    return names.select(
        surrogate_key(F.col("name")).alias("id"), "name",
        blank.alias("address"), blank.alias("contact_1"), blank.alias("contact_2"),
        blank.alias("email"), blank.alias("org_type"),
        as_of_literal(as_of).alias("updated_at"))


def new_entry_types(stage: DataFrame, existing: DataFrame) -> DataFrame:
    """Staged type names missing from the entry-type dimension, with new ids
    continuing from the largest existing id (0 for an empty table)."""
    seen = (stage.select(F.col("type").alias("entry_type_name"))
            .where(F.col("entry_type_name").isNotNull()).distinct()
            .join(existing.select("entry_type_name"), "entry_type_name", "left_anti"))
    start = existing.agg(F.coalesce(F.max("entry_type_id"), F.lit(0))).first()[0]
    return (dense_ids(seen, "entry_type_name", int(start), "entry_type_id")
            .select("entry_type_id", "entry_type_name",
                    F.lit(None).cast("string").alias("entry_type_desc")))


def dim_entry_type(stage: DataFrame, existing: DataFrame) -> DataFrame:
    """The whole entry-type dimension: existing rows unchanged plus new types."""
    existing = existing.select("entry_type_id", "entry_type_name", "entry_type_desc")
    return existing.unionByName(new_entry_types(stage, existing))


def _present(columns: list[str], df: DataFrame) -> list[str]:
    return [c for c in columns if c in df.columns]


def fact_entry(stage: DataFrame, as_of) -> DataFrame:
    """Entry fact rows: stable key on (id, doi, title, publisher), markup-free abstract.

    Landed ids are unique, so every staged row of one landing is one entry.  A store
    that may hold a landing twice passes distinct rows.
    The delivered document (raw_data) is carried when the staged rows have it.
    """
    return stage.select(
        surrogate_key(F.col("id"), F.col("doi"), F.col("title"), F.col("publisher"))
        .alias("entry_id"),
        F.col("id").alias("source_id"),
        *[c for c in STAGE_COLUMNS[1:18]],
        strip_markup(F.col("abstract")).alias("abstract"),
        *_present(["raw_data"], stage),
        as_of_literal(as_of).alias("updated_at"),
    ).select(*[c for c in FACT_COLUMNS if c != "raw_data" or "raw_data" in stage.columns])


def bridge_entry_author(fact: DataFrame, as_of) -> DataFrame:
    """Each entry's author list unnested with 1-based position, cleaned name and
    author key.  (entry_id, ordinality) is unique since every entry is one row."""
    a = F.col("a")
    name = strip_markup(a["name"])
    return fact.select("entry_id", F.posexplode("authors").alias("pos", "a")).select(
        "entry_id",
        author_key(name, a["orcid"], a["affiliations"]).alias("author_id"),
        name.alias("author_name"),
        (F.col("pos") + 1).cast("int").alias("ordinality"),
        as_of_literal(as_of).alias("updated_at"))


def bridge_author_organization(authors: DataFrame, as_of) -> DataFrame:
    """Each author's affiliation list unnested with its position and cleaned name;
    empty or 'null' names dropped without renumbering."""
    return (authors.where(F.col("organizations").isNotNull())
            .select("author_id", F.posexplode("organizations").alias("pos", "x"))
            .select("author_id", clean_org_name(F.col("x")).alias("organization_name"),
                    (F.col("pos") + 1).cast("int").alias("ordinality"))
            .where(~F.col("organization_name").isin("", "null"))
            .select(
                surrogate_key(F.col("author_id"), F.col("organization_name"),
                              F.col("ordinality")).alias("author_organization_surrogate_id"),
                "author_id", "organization_name", "ordinality",
                as_of_literal(as_of).alias("updated_at")))


def usable_date(d: Column) -> Column:
    return d.isNotNull() & in_partition_range(d)


def target_entry(fact: DataFrame, entry_types: DataFrame) -> DataFrame:
    """Target entry rows: dated entries with their type id and year partition."""
    types = entry_types.select(F.col("entry_type_name").alias("type"), "entry_type_id")
    dated = fact.where(usable_date(F.col("publication_date")))
    cols = [c for c in TARGET_ENTRY_COLUMNS if c != "raw_data" or "raw_data" in fact.columns]
    return (dated.join(types, "type", "left")
            .withColumn("pub_year", partition_label(F.col("publication_date")))
            .select(*cols))


def target_entry_rejects(fact: DataFrame) -> DataFrame:
    """Entries kept out of the target table for a missing or out-of-range date."""
    return (fact.where(~usable_date(F.col("publication_date"))
                       | F.col("publication_date").isNull())
            .select("entry_id", "source_id", "publication_date",
                    F.when(F.col("publication_date").isNull(), F.lit("missing_date"))
                    .otherwise(F.lit("date_out_of_range")).alias("reason")))


def target_entry_author(bridge: DataFrame, entries: DataFrame, as_of) -> DataFrame:
    """One row per (entry, author) of loaded entries, at the author's first position."""
    kept = bridge.join(entries.select("entry_id"), "entry_id", "left_semi")
    firsts = kept.groupBy("entry_id", "author_id").agg(
        F.min("ordinality").alias("author_sequence"))
    return firsts.select(
        surrogate_key(F.col("entry_id"), F.col("author_id")).alias("entry_author_surrogate_id"),
        "author_id", "entry_id",
        (F.col("author_sequence") == 1).alias("is_primary_author"),
        "author_sequence",
        as_of_literal(as_of).alias("updated_at"))


def target_author_organization(bridge: DataFrame) -> DataFrame:
    """Author-organisation rows with the organisation key, sequence and primary flag."""
    return bridge.select(
        "author_organization_surrogate_id", "author_id",
        surrogate_key(F.col("organization_name")).alias("organization_id"),
        F.col("ordinality").alias("affiliation_sequence"),
        (F.col("ordinality") == 1).alias("is_primary_organization"),
        "updated_at")


def entry_details(entries: DataFrame, entry_authors: DataFrame, authors: DataFrame,
                  author_orgs: DataFrame, organizations: DataFrame,
                  entry_types: DataFrame) -> DataFrame:
    """Read view: entry x its authors (one null author when none) x each author's
    organisations (one null organisation when none).

    The author side is joined on author_id first (one shuffle key for three
    joins), then meets the entries on entry_id.
    """
    orgs = organizations.select(F.col("id").alias("organization_id"),
                                F.col("name").alias("organization_name"))
    named_orgs = (author_orgs.select("author_id", "organization_id")
                  .join(orgs, "organization_id", "left")
                  .select("author_id", "organization_name"))
    per_author = (entry_authors.select("entry_id", "author_id", "is_primary_author")
                  .join(authors.select("author_id", F.col("name").alias("author_name"),
                                       "orcid"), "author_id", "left")
                  .join(named_orgs, "author_id", "left"))
    types = entry_types.select("entry_type_id", "entry_type_name")
    e = (entries.select("entry_id", "doi", "title", "publisher", "publication_date",
                        "language", "score", "container_title", "page", "isbn",
                        "reference_count", "is_referenced_by_count", "citations",
                        "cited_by", "volume", "issue", "abstract", "entry_type_id")
         .join(types, "entry_type_id", "left"))
    return e.join(per_author, "entry_id", "left").select(*DETAILS_COLUMNS)


def citation_edges(entries: DataFrame) -> DataFrame:
    """Distinct (citing_doi, cited_doi) edges from references and citing DOIs,
    with the source that gave each edge."""
    e = entries.where(F.col("doi") != UNKNOWN_DOI).select("doi", "citations", "cited_by")
    outgoing = (e.select(F.col("doi").alias("citing_doi"),
                         F.explode("citations").alias("x"))
                .where(F.col("x").isNotNull() & (F.col("x") != ""))
                .select("citing_doi", F.lower("x").alias("cited_doi"),
                        F.lit(1).alias("from_refs"), F.lit(0).alias("from_index")))
    incoming = (e.select(F.col("doi").alias("cited_doi"), F.explode("cited_by").alias("x"))
                .where(F.col("x").isNotNull() & (F.col("x") != ""))
                .select(F.lower("x").alias("citing_doi"), "cited_doi",
                        F.lit(0).alias("from_refs"), F.lit(1).alias("from_index")))
    edges = outgoing.unionByName(incoming).groupBy("citing_doi", "cited_doi").agg(
        F.max("from_refs").alias("r"), F.max("from_index").alias("i"))
    return edges.select(
        "citing_doi", "cited_doi",
        F.when((F.col("r") == 1) & (F.col("i") == 1), F.lit("both"))
        .when(F.col("r") == 1, F.lit("references"))
        .otherwise(F.lit("citation_index")).alias("source"))


def citations_within_corpus(entries: DataFrame, edges: DataFrame) -> DataFrame:
    """Per corpus DOI, distinct corpus works citing it, next to the reported count.

    Edges are reduced to per-DOI counts before meeting the corpus on the cited
    side, so a heavily cited DOI is one row by then.
    """
    corpus = (entries.where(F.col("doi") != UNKNOWN_DOI).groupBy("doi")
              .agg(F.max("is_referenced_by_count").alias("reported_citations")))
    inside = (edges.where(F.col("citing_doi") != F.col("cited_doi"))
              .join(corpus.select(F.col("doi").alias("citing_doi")), "citing_doi", "left_semi")
              .groupBy("cited_doi").agg(F.count(F.lit(1)).alias("in_corpus_citing")))
    return (inside.join(corpus, inside["cited_doi"] == corpus["doi"], "inner")
            .select("doi", "in_corpus_citing", "reported_citations"))


class Models:
    """All models of one build, lazily derived from raw rows and the existing
    entry-type table.  Each property is one model's DataFrame."""

    def __init__(self, raw: DataFrame, existing_types: DataFrame, as_of,
                 checkpoint_stage: bool = True):
        self.raw = raw
        self.existing_types = existing_types
        self.as_of = as_of
        self.checkpoint_stage = checkpoint_stage
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, make):
        if name not in self._cache:
            self._cache[name] = make()
        return self._cache[name]

    @property
    def stage(self):
        """Staged works without the delivered documents.  Every model reads them,
        so they are computed once and checkpointed to the shared folder (lineage
        cut) unless disabled; the wide raw_data column is joined back only into
        outputs that carry it."""
        def make():
            from quire.session import shared_dir
            staged = stage_works(self.raw).drop("raw_data")
            if not self.checkpoint_stage:
                return staged
            shared_dir(staged.sparkSession)
            return staged.checkpoint(eager=True)
        return self._get("stage", make)

    def _documents(self) -> DataFrame:
        return self.raw.select(F.col("id").alias("_doc_id"), "raw_data")

    def with_documents(self, df: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
        """``df`` with the raw_data of its rows, in the model's column order.

        The planner takes texts that are yet to be made for short ones, so without the hint
        all documents could be broadcast through the driver.
        """
        docs = self._documents().hint("merge")
        return df.join(docs, df[id_col] == docs["_doc_id"], "left").select(*columns)

    @property
    def stage_with_documents(self):
        return self.with_documents(self.stage, "id", STAGE_COLUMNS)

    @property
    def fact_entry_with_documents(self):
        return self.with_documents(self.fact_entry, "source_id", FACT_COLUMNS)

    @property
    def target_entry_with_documents(self):
        return self.with_documents(self.target_entry, "source_id", TARGET_ENTRY_COLUMNS)

    @property
    def dim_author(self):
        return self._get("dim_author", lambda: dim_author(self.stage, self.as_of))

    @property
    def dim_organization(self):
        return self._get("dim_organization", lambda: dim_organization(self.stage, self.as_of))

    @property
    def dim_entry_type(self):
        return self._get("dim_entry_type", lambda: dim_entry_type(self.stage, self.existing_types))

    @property
    def fact_entry(self):
        return self._get("fact_entry", lambda: fact_entry(self.stage, self.as_of))

    @property
    def bridge_entry_author(self):
        return self._get("bridge_entry_author",
                         lambda: bridge_entry_author(self.fact_entry, self.as_of))

    @property
    def bridge_author_organization(self):
        return self._get("bridge_author_organization",
                         lambda: bridge_author_organization(self.dim_author, self.as_of))

    @property
    def target_entry(self):
        return self._get("target_entry",
                         lambda: target_entry(self.fact_entry, self.dim_entry_type))

    @property
    def target_entry_author(self):
        return self._get("target_entry_author", lambda: target_entry_author(
            self.bridge_entry_author, self.target_entry, self.as_of))

    @property
    def target_author_organization(self):
        return self._get("target_author_organization",
                         lambda: target_author_organization(self.bridge_author_organization))

    @property
    def entry_details(self):
        return self._get("entry_details", lambda: entry_details(
            self.target_entry, self.target_entry_author, self.dim_author,
            self.target_author_organization, self.dim_organization, self.dim_entry_type))
