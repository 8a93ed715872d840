"""Quality scores learned from preferences between documents.

A labelled good document is preferred to a labelled bad one.  The Bradley-Terry
model gives each document a strength that is linear in its features; the chance
that one is preferred is the logistic function of the difference.  The quantile of
the strengths at the labelled share of bad documents becomes the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.words import chunks, word_hashes

SAMPLE = 20_000         # labelled documents the model is fitted on, at most
PAIRS = 60_000          # preference pairs drawn from them
BLOCK = 2_000           # pairs whose feature differences are held at once
THRESHOLD = 0.3         # score at the strength that divides good from bad
MARKS = [ord(c) for c in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"]

# Kinds of bytes: other, space, line end, lower case, upper case, digit, mark, beyond ASCII.
_KIND = np.zeros(256, np.uint8)
_KIND[[32, 9, 11, 12]] = 1
_KIND[[10, 13]] = 2
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[MARKS], _KIND[128:] = 3, 4, 5, 6, 7


def features(texts: list[str | None]) -> np.ndarray:
    """One row per text: how its characters, words and lines are distributed.

    Shares of marks and of neighbouring kinds of characters, word length, and how
    much words and lines repeat.  Null and empty texts have zeros only.
    """
    rows = []
    for a, b in chunks(texts):
        words, at = word_hashes(texts[a:b])
        for text, s, e in zip(texts[a:b], at[:-1], at[1:]):
            data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
            if not len(data):
                rows.append(np.zeros(len(MARKS) + 64 + 7))
                continue
            kind = _KIND[data]
            pairs = np.bincount(kind[:-1] * np.uint8(8) + kind[1:], minlength=64) / len(data)
            marks = np.bincount(data, minlength=256)[MARKS] / len(data)
            own, n = words[s:e], max(1, e - s)
            counts = np.unique(own, return_counts=True)[1] if e > s else np.zeros(1, int)
            lines = [x for x in text.split("\n") if x]
            rows.append(np.concatenate([np.sqrt(marks), np.sqrt(pairs), [
                1.0, np.log1p(e - s) / 10, min(len(data) / n, 40) / 10, len(counts) / n ** 0.8,
                (own[1:] == own[:-1]).sum() / n, counts.max() / n, 1 - len(set(lines)) / max(1, len(lines))]]))
    return np.array(rows).reshape(len(texts), -1)


@dataclass(frozen=True)
class PreferenceModel:
    """Feature weights and the strength at which the score is ``THRESHOLD``."""

    weights: np.ndarray
    cut: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Scores from 0 to 1, rising with the strength."""
        strength = features(texts) @ self.weights - self.cut if len(texts) else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(strength, -500, 500)) * (1 - THRESHOLD) / THRESHOLD)


def fit_preferences(x: np.ndarray, good: np.ndarray, decay: float = 1.0, seed: int = 3) -> PreferenceModel:
    """Fit by Newton's method the logistic loss of random (good, bad) feature differences.

    Without both kinds there is no preference; all texts then score above the threshold.
    """
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(better) or not len(worse):
        return PreferenceModel(np.zeros(len(MARKS) + 64 + 7), -1.0)
    draw = np.random.default_rng(seed)
    first, second = draw.choice(better, PAIRS), draw.choice(worse, PAIRS)
    w = np.zeros(x.shape[1])
    for _ in range(25):
        curve, slope = decay * np.eye(len(w)), -decay * w
        for a in range(0, PAIRS, BLOCK):  # all differences at once would take several times the memory of ``x``
            d = x[first[a:a + BLOCK]] - x[second[a:a + BLOCK]]
            p = 1 / (1 + np.exp(np.clip(d @ w, -500, 500)))
            curve += (d * (p * (1 - p))[:, None]).T @ d
            slope += d.T @ p
        step = np.linalg.solve(curve, slope)
        w += step
        if abs(step).max() < 1e-6:
            break
    strengths = np.sort(x @ w)
    return PreferenceModel(w, float(strengths[len(worse) - 1:len(worse) + 1].mean()))


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> PreferenceModel:
    """Fit the model on at most ``sample`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null rows are left out).
    """
    chosen = (labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    size = len(MARKS) + 64 + 7

    def describe(frames):
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "good": frame["quality"] == 1,
                                "x": [row.tobytes() for row in features(frame["text"].tolist())]})

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInPandas(describe, "doc_id long, good boolean, x binary").toPandas())
    rows = rows.sort_values("doc_id", kind="stable")
    x = np.frombuffer(b"".join(rows["x"]), float).reshape(len(rows), size)
    return fit_preferences(x, rows["good"].to_numpy(bool))


def quality_score(model: PreferenceModel, text: Column) -> Column:
    """The model's score of a text column, computed in Arrow batches."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()))
    return score(text)


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document is kept from learning, by the checksum of its id; false without id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = learn_quality(docs, labels.where(~held_out(F.col("doc_id"), 5, 0)))
    scored = docs.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"),
                         quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
