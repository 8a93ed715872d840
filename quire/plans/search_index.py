"""Stored text indexes that follow the warehouse load by load.

Each load writes the words and trigrams of its own works only, as one segment with the
works themselves, so works and indexes change together.  A word belongs to a delivery.
Readers take the words of the deliveries that are current, so the words of a replaced one
are gone at once; they leave the storage when segments are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import strip_markup
from quire.operators import text_index as T
from quire.plans.segments import Segment, SegmentedTables, SegmentWriter
from quire.plans.store import newest_per_key, work_key

WORKS = "_key string, source_id bigint, fetched_at timestamp, doi string, title string, authors array<string>"
TOKENS = "source_id bigint, position int, term string"
TERMS = "term string, source_id bigint, positions array<int>, term_frequency int"
TRIGRAMS = "trigram string, kind string, source_id bigint"

_WORDS = {"entry_token": TOKENS, "entry_term": TERMS, "text_trigram": TRIGRAMS}
_KEPT = ["source_id", "fetched_at", "doi", "title", "authors", "_segment"]
_WORD = ["_segment", "source_id"]


class SearchIndex:
    """Works of a warehouse with the positions of their words, an inverted index and trigrams."""

    def __init__(self, spark: SparkSession, path: str):
        self.tables = SegmentedTables(spark, path)

    def load(self, staged: DataFrame) -> None:
        """Add or update the works of one load: staged rows with their ``fetched_at``.

        Loading the same rows again changes nothing.
        """
        rows = staged.select(
            work_key(F.col("doi"), F.col("id")).alias("_key"), F.col("id").alias("source_id"), "fetched_at", "doi", "title",
            F.transform("authors", lambda a: a["name"]).alias("authors"), strip_markup(F.col("abstract")).alias("abstract"))
        newest = newest_per_key(rows, [c for c in rows.columns if c != "_key"]).checkpoint()
        tokens = T.token_index(newest.withColumnRenamed("source_id", "entry_id"))
        # works are brought together, not their words, which are many times as many
        terms = T.inverted_index(T.token_index(newest.withColumnRenamed("source_id", "entry_id").repartition("entry_id")))
        with self.tables.load() as segment:
            self._write(segment, newest.drop("abstract"), tokens.withColumnRenamed("entry_id", "source_id"),
                        terms.withColumnRenamed("entry_id", "source_id"), self._trigrams(newest))
        self.tables.merge(self._merge)

    @staticmethod
    def _trigrams(works: DataFrame) -> DataFrame:
        texts = works.select(F.lit("title").alias("kind"), F.col("source_id").alias("id"), F.col("title").alias("text")).union(
            works.select(F.lit("author"), "source_id", F.explode("authors")))
        return T.trigram_table(texts).select("trigram", "kind", F.col("id").alias("source_id"))

    @staticmethod
    def _write(segment: SegmentWriter, works: DataFrame, tokens: DataFrame, terms: DataFrame, trigrams: DataFrame) -> None:
        """Rows are stored in order of term and trigram, so that a search reads only the stretches that may hold its words."""
        segment.write_together({
            "works": works, "entry_token": tokens, "entry_term": terms.sortWithinPartitions("term"),
            "text_trigram": trigrams.sortWithinPartitions("trigram")})

    def _merge(self, segments: list[Segment], writer: SegmentWriter) -> None:
        works = self._current(segments).checkpoint()
        gone = self._replaced(works, segments).checkpoint()
        kept = [self._without(gone, table, segments) for table in _WORDS]
        self._write(writer, works.drop("_segment"), *kept)

    def _current(self, segments: list[Segment] | None = None, columns: list[str] = _KEPT) -> DataFrame:
        """The newest delivery of each work; of one loaded twice, the rows of one segment."""
        rows = self.tables.read("works", WORKS, segments)
        return newest_per_key(rows.dropDuplicates(["source_id"]), columns)

    def _replaced(self, current: DataFrame, segments: list[Segment] | None = None) -> DataFrame:
        """The deliveries that are not among the ``current`` ones, usually far fewer than the others."""
        rows = self.tables.read("works", WORKS, segments).select(*_WORD)
        return rows.join(current.select(*_WORD), _WORD, "left_anti").distinct()

    def _without(self, gone: DataFrame, table: str, segments: list[Segment] | None = None) -> DataFrame:
        """The rows of a table that belong to no delivery in ``gone``."""
        rows = self.tables.read(table, _WORDS[table], segments).where(F.col("source_id").isNotNull())
        return rows.join(gone, _WORD, "left_anti").drop("_segment")

    def works(self) -> DataFrame:
        """The current works: ``source_id``, ``doi``, ``title`` and the names of their ``authors``."""
        return self._current().select("source_id", "doi", "title", "authors")

    def read(self, table: str) -> DataFrame:
        """One of ``entry_token``, ``entry_term`` and ``text_trigram``, for the current works."""
        return self._without(self._replaced(self._current(columns=_WORD)), table)

    def term_counts(self) -> DataFrame:
        """Per term the current works that have it and how often it occurs in them."""
        return self.read("entry_term").groupBy("term").agg(
            F.count(F.lit(1)).alias("works"), F.sum("term_frequency").alias("occurrences"))

    def find_words(self, query: str) -> DataFrame:
        """Current works whose title or abstract has every word of ``query``; none without words."""
        words = T.query_words(query)
        hits = (self.read("entry_term").where(F.col("term").isin(words)).groupBy("source_id")
                .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == max(1, len(words))))
        return self.works().join(hits, "source_id", "left_semi")

    def find_text(self, pattern: str) -> DataFrame:
        """Current works with ``pattern`` in their title or an author's name, case ignored."""
        works, text = self.works(), pattern.lower()
        grams = T.pattern_trigrams(pattern)
        if grams:  # a shorter pattern has no trigram to look up
            hits = (self.read("text_trigram").where(F.col("trigram").isin(grams)).groupBy("kind", "source_id")
                    .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == len(grams)))
            works = works.join(hits, "source_id", "left_semi")
        return works.where(F.lower("title").contains(text) | F.exists("authors", lambda a: F.lower(a).contains(text)))
