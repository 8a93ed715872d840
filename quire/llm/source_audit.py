"""How far the sources of each language depart from one another in their vocabulary.

Tasks count the terms of their documents.  Terms common enough in a language are kept,
and each source's smoothed shares of them are compared with those of every other source
and of the whole language.

The terms that stand out most in a source are found by a dominance skyband: a term is
dominated by one that is at least as frequent in the source, no more frequent in the
language and earlier in byte order.  The other then ranks first, whatever the totals are.
So each part of a source's terms keeps only those that fewer than k others dominate; the
parts are merged in the same way, and only what is left is ranked exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.llm.stored import stored
from quire.llm.words import LOWER

HELD_TERMS = 1 << 20    # counts a task holds before it hands them over
TERM_BLOCK = 1 << 12    # terms whose shares are compared at once
UNIT = 1_000_000_000    # shares are counted in billionths

_GROUP = ["lang", "source"]
# everything but letters A-Z, a-z and bytes of other scripts parts terms
_TERMS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in LOWER)
_COUNTS = "lang string, source string, term binary, n long, docs long"


def _count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences of each term and documents that hold it, by language and source.

    A group without terms is kept by one row without a term.
    """
    n: dict[tuple, Counter] = defaultdict(Counter)
    docs: dict[tuple, Counter] = defaultdict(Counter)
    held = 0

    def counts() -> Iterator[pd.DataFrame]:
        for (lang, source), terms in n.items():
            yield pd.DataFrame({"lang": lang, "source": source, "term": [None, *terms],
                                "n": [0, *terms.values()], "docs": [0, *(docs[lang, source][t] for t in terms)]})

    for frame in frames:
        for lang, source, text in zip(frame["lang"], frame["source"], frame["text"]):
            found = text.encode("utf-8", "replace").translate(_TERMS).split()
            group = n[lang, source]
            before = len(group)
            group.update(found)
            docs[lang, source].update(set(found))
            held += len(group) - before
            if held > HELD_TERMS:
                yield from counts()
                n.clear()
                docs.clear()
                held = 0
    yield from counts()


def skyband(n: np.ndarray, lang_n: np.ndarray, k: int, band: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """Positions, in byte order of the terms, of those that fewer than ``k`` earlier ones dominate.

    ``band`` holds the counts of terms kept before.  Comparing with kept terms is enough:
    whatever dominates a dropped term also dominates what that term dominates.
    """
    held_n, held_lang = band if band else (n[:0], lang_n[:0])
    kept = []
    for s in range(0, len(n), 256):
        a, b = n[s:s + 256], lang_n[s:s + 256]
        above = ((held_n >= a[:, None]) & (held_lang <= b[:, None])).sum(axis=1)
        within = np.tril((a >= a[:, None]) & (b <= b[:, None]), -1)
        # terms dropped here may still count for later ones of the block: they are dominated by k or more anyway
        use = above + within.sum(axis=1) < k
        kept.append(s + np.flatnonzero(use))
        held_n, held_lang = np.append(held_n, a[use]), np.append(held_lang, b[use])
    return np.concatenate(kept) if kept else np.empty(0, np.int64)


def _skybands(frames: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """The skyband of each source's terms in this part; rows come sorted by source and term."""
    last, band = None, None
    for frame in frames:
        for key, part in frame.groupby(_GROUP, sort=False):
            if key != last:
                last, band = key, (np.empty(0, np.int64), np.empty(0, np.int64))
            n, lang_n = part["n"].to_numpy(), part["lang_n"].to_numpy()
            kept = skyband(n, lang_n, k, band)
            band = np.append(band[0], n[kept]), np.append(band[1], lang_n[kept])
            yield part.iloc[kept]


def _distances(shares: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Summed differences of a block of terms between all sources of a language."""
    sources = sources.sort_values("source", ignore_index=True)
    names = sources["source"]
    terms, column = np.unique(shares["term"].to_numpy(object), return_inverse=True)
    table = np.repeat(sources["none"].to_numpy()[:, None], len(terms), 1)
    table[pd.Index(names).get_indexer(shares["source"]), column] = shares["p"]
    out = [pd.DataFrame({"lang": sources["lang"], "source": names[i], "item": names,
                         "value": np.abs(table - row).sum(axis=1)}).drop(i) for i, row in enumerate(table)]
    return pd.concat(out)


def _share(n: Column, total: Column, terms: Column) -> Column:
    """1 + the whole billionths of the smoothed share, in exact arithmetic."""
    exact = lambda c: c.cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", (exact(n) + 5) * F.lit(UNIT).cast("decimal(10,0)"), exact(total) + exact(terms) * 5)


def audit_sources(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """Compare the sources of each language by their terms.

    ``docs`` has ``text``, ``lang`` and ``source``; null counts as empty text, and other
    columns are ignored.  Terms are runs of letters and of characters beyond ASCII, A-Z in
    lower case; a language keeps those in at least ``min_docs`` of its rows.  Returns
    ``lang, source, part, item, value, rank`` with two parts for every source: ``pair``
    has all other sources of the language by the summed difference of their term shares,
    ``term`` the ``top`` terms whose share exceeds the language's most.  Ties go by the
    byte order of the item.  Shares are in billionths, smoothed by 5 occurrences a term.
    """
    counts = stored(docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
                    .mapInPandas(_count, _COUNTS).groupBy(*_GROUP, F.col("term").cast("string").alias("term"))
                    .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    kept = stored(counts.where("term is not null").groupBy("lang", "term")
                  .agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
                  .where(F.col("docs") >= min_docs).drop("docs"), "kept-terms")
    terms = stored(counts.drop("docs").join(kept, ["lang", "term"]), "source-terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("v"), F.sum("lang_n").alias("lang_total"))
    totals = terms.groupBy(*_GROUP).agg(F.sum("n").alias("total"))
    groups = stored(counts.where("term is null").select(*_GROUP).join(totals, _GROUP, "left").join(langs, "lang", "left")
                    .na.fill(0, ["total", "v", "lang_total"]), "sources")

    bands = terms.repartition("lang", "term").sortWithinPartitions(*_GROUP, "term").mapInPandas(
        lambda f: _skybands(f, top), terms.schema)
    bands = bands.repartition(*_GROUP).sortWithinPartitions(*_GROUP, "term").mapInPandas(
        lambda f: _skybands(f, top), terms.schema)
    p, q = _share(F.col("n"), F.col("total"), F.col("v")), _share(F.col("lang_n"), F.col("lang_total"), F.col("v"))
    by_term = bands.join(groups, _GROUP).select(*_GROUP, F.lit("term").alias("part"), F.col("term").alias("item"),
                                                (p - q).alias("value")).where("value > 0")

    blocks = groups.withColumn("block", F.explode(F.expr(f"sequence(0, v div {TERM_BLOCK})")))
    none = F.when(F.col("v") > 0, _share(F.lit(0), F.col("total"), F.col("v"))).otherwise(0)
    block = F.pmod(F.xxhash64("term"), F.expr(f"v div {TERM_BLOCK} + 1"))
    shares = terms.join(groups, _GROUP).select("lang", block.alias("block"), "source", "term", p.alias("p"))
    by_pair = (shares.groupBy("lang", "block").cogroup(
        blocks.select("lang", "block", "source", none.alias("none")).groupBy("lang", "block"))
        .applyInPandas(_distances, "lang string, source string, item string, value long")
        .groupBy(*_GROUP, "item").agg(F.sum("value").alias("value"))
        .select(*_GROUP, F.lit("pair").alias("part"), "item", "value"))

    rank = F.row_number().over(Window.partitionBy(*_GROUP, "part").orderBy(F.desc("value"), "item"))
    return by_pair.union(by_term).withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top))


def document_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vocabulary of every source of the documents against the rest of its language."""
    return audit_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
