"""Weights of works and journals in the citation network."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.plans.models import UNKNOWN_DOI
from quire.session import shared_dir

FOLLOWED = 0.85     # share of its weight that a work hands on to the works it cites
TOLERANCE = 1e-4    # sum of all weights still on their way, in units of the least weight


def citation_weights(edges: DataFrame) -> DataFrame:
    """``doi, n_citing, weight`` of every DOI in ``edges`` (``citing_doi``, ``cited_doi``, distinct).

    Every DOI starts with the same amount.  In each pass what arrived last is handed on to
    the cited DOIs in equal parts, less 15%, until next to nothing moves; a DOI's weight is
    its share of all that ever arrived.  DOIs that cite nothing would hand their weight on
    to all DOIs alike, which changes no share.  The passes follow only citations between
    DOIs that both cite and are cited: a DOI that nobody cites hands on its start alone, and
    one that cites nothing gets its amount once, when all others are known.

    Each remaining pass moves at most 85% of the one before, so the stop bounds the
    relative error of every weight by ``TOLERANCE`` * 0.85 / 0.15.
    """
    shared_dir(edges.sparkSession)
    edges = edges.where(F.col("citing_doi") != F.col("cited_doi")).select("citing_doi", "cited_doi")
    cites = edges.groupBy("citing_doi").agg((F.lit(FOLLOWED) / F.count(F.lit(1))).alias("part"))
    paths = edges.join(cites, "citing_doi").checkpoint()
    onward = paths.join(paths.select(F.col("citing_doi").alias("cited_doi")).distinct(), "cited_doi", "left_semi")
    moved = onward.groupBy(F.col("cited_doi").alias("doi")).agg(F.sum("part").alias("amount")).checkpoint()
    inner = onward.join(moved.select(F.col("doi").alias("citing_doi")), "citing_doi", "left_semi").checkpoint()
    arrived = [moved]
    while (moved.agg(F.sum("amount")).head()[0] or 0) > TOLERANCE:
        moved = (inner.join(moved, F.col("citing_doi") == F.col("doi"))
                 .groupBy("cited_doi").agg(F.sum(F.col("part") * F.col("amount")).alias("amount"))
                 .select(F.col("cited_doi").alias("doi"), "amount").checkpoint())
        arrived.append(moved)
    reached = reduce(DataFrame.unionAll, arrived).groupBy(F.col("doi").alias("citing_doi")).agg(F.sum("amount").alias("more"))
    received = paths.join(reached, "citing_doi", "left").groupBy(F.col("cited_doi").alias("doi")).agg(
        F.sum(F.col("part") * (1 + F.coalesce("more", F.lit(0.0)))).alias("amount"), F.count(F.lit(1)).alias("n_citing"))
    every = paths.select(F.explode(F.array("citing_doi", "cited_doi")).alias("doi")).distinct()
    total = every.join(received, "doi", "left").select(
        "doi", F.coalesce("n_citing", F.lit(0)).alias("n_citing"), (1 + F.coalesce("amount", F.lit(0.0))).alias("amount")).checkpoint()
    everything = total.agg(F.sum("amount")).head()[0] or 1.0
    return total.select("doi", "n_citing", (F.col("amount") / everything).alias("weight"))


def citation_rank(entries: DataFrame, edges: DataFrame) -> DataFrame:
    """The weights of the DOIs that ``entries`` hold."""
    return citation_weights(edges).join(entries.select("doi").distinct(), "doi", "left_semi")


def journal_impact(works: DataFrame, links: DataFrame) -> DataFrame:
    """Citations that a journal's works of two years received in the year after, for each such work.

    ``works`` has one row per work: ``doi``, ``publication_date`` and ``container_title``,
    the journal.  ``links`` are rows of the citation index; a pair of DOIs counts once, in
    the earliest year given for it.  Counts per cited DOI come first, so a DOI with very
    many citations meets its work as a few rows.
    """
    papers = works.where((F.col("doi") != UNKNOWN_DOI) & F.col("publication_date").isNotNull()
                         & (F.trim("container_title") != "")).select(
        "doi", F.col("container_title").alias("journal"),
        F.explode(F.array(F.year("publication_date") + 1, F.year("publication_date") + 2)).alias("year"))
    year = F.when(F.col("creation").rlike("^[0-9]{4}"), F.substring("creation", 1, 4).cast("int"))
    cited = (links.select(F.lower("citing").alias("citing"), F.lower("cited").alias("doi"), year.alias("year"))
             .groupBy("citing", "doi").agg(F.min("year").alias("year")).where("year is not null")
             .groupBy("doi", "year").agg(F.count(F.lit(1)).alias("n")))
    return (papers.join(cited, ["doi", "year"], "left")
            .groupBy("journal", "year").agg(F.count(F.lit(1)).alias("works"), F.coalesce(F.sum("n"), F.lit(0)).alias("citations"))
            .join(cited.select("year").distinct(), "year", "left_semi")
            .select("journal", "year", "works", "citations", (F.col("citations") / F.col("works")).alias("impact")))
