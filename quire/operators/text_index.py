"""Full-text and substring search structures.

token table: one row per token occurrence (entry, position, term);
inverted index: per (term, entry) the positions; trigram table: per text the
distinct runs of 3 code points, which narrows substring search to candidates that
hold every trigram of the pattern before the exact test.
"""

from __future__ import annotations

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import WORD, words



def query_words(query: str) -> list[str]:
    """Query words split and lower-cased like the token table; repeats dropped."""
    return sorted(set(regex.findall(WORD, (query or "").lower())))


def token_index(entries: DataFrame) -> DataFrame:
    """Positional tokens of title + ' ' + abstract (null parts empty), lower-cased."""
    text = F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("abstract", F.lit("")))
    return (entries.select("entry_id", F.posexplode(words(text)).alias("pos", "term"))
            .select("entry_id", (F.col("pos") + 1).cast("int").alias("position"), "term"))


def inverted_index(tokens: DataFrame) -> DataFrame:
    """Per distinct (term, entry): ascending positions and their number."""
    return tokens.groupBy("term", "entry_id").agg(
        F.array_sort(F.collect_list("position")).alias("positions"),
        F.count(F.lit(1)).cast("int").alias("term_frequency"))


def term_search(tokens: DataFrame, entries: DataFrame, query: str) -> DataFrame:
    """Entries whose tokens include every query word (no ranking)."""
    qwords = query_words(query)
    if not qwords:
        return entries.select("entry_id", "doi", "title").limit(0)
    hits = (tokens.where(F.col("term").isin(qwords)).select("entry_id", "term").distinct()
            .groupBy("entry_id").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") == len(qwords)))
    return entries.join(hits, "entry_id", "left_semi").select("entry_id", "doi", "title")


def searchable_texts(entries: DataFrame, authors: DataFrame) -> DataFrame:
    """Texts served by substring search: entry titles and author names."""
    return (entries.select(F.lit("title").alias("kind"), F.col("entry_id").alias("id"),
                           F.col("title").alias("text"))
            .unionByName(authors.select(F.lit("author").alias("kind"),
                                        F.col("author_id").alias("id"),
                                        F.col("name").alias("text"))))


def trigram_table(texts: DataFrame) -> DataFrame:
    """Distinct (kind, id, trigram) of the lower-cased texts.

    The texts of an id are brought together, not their trigrams, which are many times as many.
    """
    def runs(text):
        return F.transform(F.sequence(F.lit(1), F.length(text) - 2), lambda i: F.substring(text, i, F.lit(3)))
    return (texts.select("kind", "id", F.lower("text").alias("text")).where(F.length("text") >= 3)
            .groupBy("kind", "id").agg(F.collect_set("text").alias("texts"))
            .select("kind", "id", F.explode(F.array_distinct(F.flatten(F.transform("texts", runs)))).alias("trigram")))


def pattern_trigrams(pattern: str) -> list[str]:
    p = pattern.lower()
    return sorted({p[i:i + 3] for i in range(len(p) - 2)})


def substring_search(texts: DataFrame, pattern: str,
                     trigrams: DataFrame | None = None) -> DataFrame:
    """Texts containing ``pattern`` literally, case ignored.

    With a stored trigram table and a pattern of 3 or more characters, only the
    texts holding every trigram of the pattern are tested.
    """
    test = F.lower("text").contains(pattern.lower())
    grams = pattern_trigrams(pattern)
    if trigrams is None or not grams:
        return texts.where(test).select("kind", "id", "text")
    candidates = (trigrams.where(F.col("trigram").isin(grams))
                  .groupBy("kind", "id").agg(F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") == len(grams)).select("kind", "id"))
    return (texts.join(candidates, ["kind", "id"], "left_semi").where(test)
            .select("kind", "id", "text"))
