"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row are bound
into one vector: the first letter's rotated by two places, times the second's
rotated by one, times the third's.  A text is the sum of its bound vectors, a
language the sum of its texts, and a text belongs to the language with the most
similar vector by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.quality import held_out
from quire.llm.words import chunks, mix

DIMENSIONS = 1024
BLOCK = 4096            # distinct letter triples bound at a time
SCALE = 1 << 20         # texts are added as whole numbers, so that the order does not matter


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """The +1/-1 vector of each code point, the same in every process; 0 is a word's edge."""
    seeds = letters.astype(np.uint64)[:, None] * np.uint64(DIMENSIONS) + np.arange(DIMENSIONS, dtype=np.uint64)
    return (mix(seeds + np.uint64(1)) >> np.uint64(63)).astype(np.int8) * 2 - 1


def _triples(text: str | None) -> np.ndarray:
    """Codes of all letter triples; other characters between words count as one edge."""
    code = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    code = np.concatenate([[0], np.where(_letters()[code], code, 0), [0]])
    code = code[np.concatenate([[True], (code[1:] != 0) | (code[:-1] != 0)])]
    return code[:-2] << 42 | code[1:-1] << 21 | code[2:] if len(code) > 2 else code[:0]


def profiles(texts: list[str | None]) -> np.ndarray:
    """The vector of each text scaled to length 1; zeros for a text without letters."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for a, b in chunks(texts, 1 << 19):
        triples = [_triples(t) for t in texts[a:b]]
        rows = np.repeat(np.arange(b - a), [len(t) for t in triples])
        kinds, which = np.unique(np.concatenate(triples), return_inverse=True)
        order = np.argsort(which, kind="stable")
        starts = np.searchsorted(which[order], np.arange(0, len(kinds) + BLOCK, BLOCK))
        for block, (s, e) in enumerate(zip(starts[:-1], starts[1:])):
            these = kinds[block * BLOCK:(block + 1) * BLOCK]
            if not len(these):
                break
            known, at = np.unique(np.concatenate([these >> 42, these >> 21 & 0x1FFFFF, these & 0x1FFFFF]),
                                  return_inverse=True)
            vectors, (x, y, z) = letter_vectors(known), at.reshape(3, -1)
            bound = np.roll(vectors, 2, axis=1)[x] * np.roll(vectors, 1, axis=1)[y] * vectors[z]
            cell = rows[order[s:e]] * len(these) + which[order[s:e]] - block * BLOCK
            counts = np.bincount(cell, minlength=(b - a) * len(these)).reshape(b - a, -1)
            out[a:b] += counts.astype(np.float32) @ bound.astype(np.float32)
    length = np.linalg.norm(out, axis=1, keepdims=True)
    return np.divide(out, length, out=np.zeros_like(out), where=length > 0)


@dataclass(frozen=True)
class LanguageModel:
    """Language names in order and their unit vectors."""

    names: list[str]
    vectors: np.ndarray

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """``lang_pred`` and ``score``, the cosine (0 if negative); ``und`` without letters."""
        x = profiles(texts)
        near = x @ self.vectors.T if self.names else np.zeros((len(x), 1), np.float32)
        best = near.argmax(axis=1) if len(x) else np.zeros(0, int)
        known = x.any(axis=1) & bool(self.names)
        names = np.array([*self.names, "und"], object)
        return pd.DataFrame({"lang_pred": names[np.where(known, best, -1)],
                             "score": np.where(known, np.clip(near[np.arange(len(x)), best], 0, 1), 0).astype(float)})


def _sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total: dict[str, np.ndarray] = {}
    for frame in frames:
        x = np.rint(profiles(frame["text"].tolist()) * SCALE).astype(np.int64)
        for lang, at in frame.groupby("lang").indices.items():
            total[lang] = total.get(lang, 0) + x[at].sum(axis=0)
    if total:
        yield pd.DataFrame({"lang": list(total), "total": list(total.values())})


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Learn a vector per value of ``lang`` from ``text``; rows with a null in either are left out.

    Tasks add up their own texts; only one vector per language reaches the driver.
    """
    sums = (docs.where("lang is not null and text is not null").select("lang", "text")
            .mapInPandas(_sums, "lang string, total array<long>")
            .select("lang", F.posexplode("total")).groupBy("lang", "pos").agg(F.sum("col").alias("x"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "x")))["x"].alias("total"))
            .orderBy("lang").collect())
    vectors = np.array([row.total for row in sums], float).reshape(-1, DIMENSIONS)
    keep = vectors.any(axis=1)
    vectors = vectors[keep] / np.linalg.norm(vectors[keep], axis=1, keepdims=True)
    return LanguageModel([row.lang for row, k in zip(sums, keep) if k], vectors.astype(np.float32))


def language(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang_pred`` and ``score`` for a text column."""
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts.tolist())
    return predict(text)


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"), 4, 2)))
    found = docs.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"),
                        language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.*")
