"""Warehouse analytics: author output, self-citation shares, publisher rollups.

All three are grouped aggregations with map-side partial aggregation, so a
prolific author, a heavily cited work or a dominant publisher is reduced on
every executor before its rows meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def author_productivity(entries: DataFrame, entry_authors: DataFrame,
                        authors: DataFrame) -> DataFrame:
    """Per author identity: loaded entries, entries as primary author, and the
    first and last publication year."""
    per = (entry_authors.select("entry_id", "author_id", "is_primary_author")
           .join(entries.select("entry_id", "publication_date"), "entry_id")
           .groupBy("author_id")
           .agg(F.count(F.lit(1)).alias("entries"),
                F.count(F.when(F.col("is_primary_author"), 1)).alias("primary_entries"),
                F.min(F.year("publication_date")).alias("first_year"),
                F.max(F.year("publication_date")).alias("last_year")))
    return (per.join(authors.select("author_id", "name", "orcid"), "author_id", "left")
            .select("author_id", "name", "orcid", "entries", "primary_entries",
                    "first_year", "last_year"))


def self_citation_share(citation_links: DataFrame) -> DataFrame:
    """Per cited DOI (lower-cased): distinct citing DOIs and how many of them are
    journal or author self-citations (a pair counts as self-citing when any of
    its delivered rows says 'yes')."""
    pairs = (citation_links
             .select(F.lower("cited").alias("cited"), F.lower("citing").alias("citing"),
                     (F.lower(F.trim("journal_sc")) == "yes").cast("int").alias("j"),
                     (F.lower(F.trim("author_sc")) == "yes").cast("int").alias("a"))
             .groupBy("cited", "citing").agg(F.max("j").alias("j"), F.max("a").alias("a")))
    per = pairs.groupBy("cited").agg(
        F.count(F.lit(1)).alias("n_citing"),
        F.sum("j").cast("bigint").alias("journal_self"),
        F.sum("a").cast("bigint").alias("author_self"))
    return per.select("cited", "n_citing", "journal_self", "author_self",
                      (F.col("journal_self") / F.col("n_citing")).alias("journal_self_share"),
                      (F.col("author_self") / F.col("n_citing")).alias("author_self_share"))


def publisher_year_rollup(entries: DataFrame) -> DataFrame:
    """Entries and reported citations per (publisher, year), with per-publisher
    subtotals (year null) and a grand total (both null); ``level`` tells them apart."""
    return (entries.select("publisher", F.year("publication_date").alias("year"),
                           "is_referenced_by_count")
            .rollup("publisher", "year")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.sum("is_referenced_by_count").cast("bigint").alias("citations"),
                 F.grouping_id().alias("level"))
            .select("publisher", "year", "entries", "citations",
                    F.col("level").cast("int").alias("level")))
