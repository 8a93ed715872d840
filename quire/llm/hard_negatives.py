"""Hard negatives for contrastive training, found through rotated one-bit codes.

Every vector is rotated several times at random, and only the signs are kept.  With
the signs goes their alignment: how far the vector lies along the direction that the
signs stand for.  For an anchor, the bits under its own rotated components are counted
(popcount), which gives the part of the inner product along that direction.  What is
left is at right angles to it, so the Cauchy-Schwarz inequality bounds it.  Every pair
thus has an interval that surely holds its score.  Only pairs whose interval reaches the
scores still wanted are scored by their whole integer vectors, so results are exact.

Anchors and vectors meet in cells: a block of anchors and a part of all vectors.  A
cell holds its anchors and their best finds only; the vectors stream past.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.llm.stored import stored
from quire.llm.vector_search import hadamard

ROTATIONS = 8
PLANES = 6              # bits of an anchor's rotated components
ANCHOR_BLOCK = 1 << 14  # anchors of a cell
SLICE = 64, 4096        # anchors and vectors compared at once
FIRST = 64              # vectors an anchor scores first, to learn what is wanted

_CODE = "vec_id long, label long, vector binary, code binary, scale double, rest double, length double"
_CELL = ["kind", "anchor_part", "row_part"]
_LEAST, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def _signs(width: int) -> np.ndarray:
    return np.random.default_rng([ROTATIONS, width]).choice([-1.0, 1.0], (ROTATIONS, 3, width))


def _rotated(x: np.ndarray) -> np.ndarray:
    """All rotations of each row, side by side."""
    width = 1 << max(0, x.shape[1] - 1).bit_length()
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    out = []
    for signs in _signs(width):
        y = x
        for s in signs:
            y = hadamard(y * s)
        out.append(y)
    return np.concatenate(out, 1)


def _direction(bits: np.ndarray) -> np.ndarray:
    """The sum of the sign vectors of each row, turned back by their rotations."""
    width = bits.shape[1] // ROTATIONS
    total = np.zeros((len(bits), width))
    for r, signs in enumerate(_signs(width)):
        y = np.where(bits[:, r * width:(r + 1) * width], 1.0, -1.0)
        for s in signs[::-1]:
            y = hadamard(y) * s
        total += y
    return total


def _words(bits: np.ndarray) -> np.ndarray:
    """Bits of each row as whole 64-bit words."""
    packed = np.packbits(bits, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def _encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Signs of each vector, with what turns a count of signs into an interval."""
    for frame in frames:
        if not len(frame):
            continue
        x = np.array(frame["vector"].tolist(), np.int64)
        norm = np.sqrt((x.astype(float) ** 2).sum(axis=1))
        turned = _rotated(x / np.maximum(norm, 1e-300)[:, None])
        bits = turned > 0
        length = np.sqrt((_direction(bits) ** 2).sum(axis=1))
        along = np.minimum(np.abs(turned).sum(axis=1) / length, 1)
        yield pd.DataFrame({
            "vec_id": frame["vec_id"], "label": frame["label"], "vector": [v.tobytes() for v in x],
            "code": [c.tobytes() for c in _words(bits)], "scale": norm * along / length,
            "rest": norm * np.sqrt(1 - along ** 2), "length": length})


def _matrix(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind).reshape(len(column), -1)


class _Search:
    """The best ``k`` finds of every request of a block of anchors.

    A request asks for rows whose score lies in a band.  The anchors' own rows never count.
    """

    def __init__(self, anchors: pd.DataFrame, k: int, same_label: bool):
        self.k, self.same_label = k, same_label
        self.ids, self.labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        self.x = _matrix(anchors["vector"], np.int64)
        self.norm = np.sqrt((self.x.astype(float) ** 2).sum(axis=1))
        asked = [(i, *ask) for i, asks in enumerate(anchors["asks"])
                 for ask in ([(-1, _LEAST, _MOST)] if asks is None else [(a["id"], a["low"], a["high"]) for a in asks])]
        self.anchor, self.name, self.low, self.high = np.array(asked, np.int64).reshape(-1, 4).T
        self.first = np.searchsorted(self.anchor, np.arange(len(self.ids) + 1))
        self.score = np.full((len(asked), k), _LEAST)
        self.found = np.full((len(asked), k), -1)
        self.filled = np.zeros(len(asked), np.int64)
        y = _rotated(self.x.astype(float))
        start = y.min(axis=1, keepdims=True)
        step = np.maximum(y.max(axis=1, keepdims=True) - start, 1e-300) / (2 ** PLANES - 1)
        level = np.rint((y - start) / step).astype(np.uint8)
        self.start, self.step = start, step
        self.total = (start * y.shape[1] + step * level.sum(axis=1, keepdims=True))
        self.error = np.abs(y - start - step * level).sum(axis=1, keepdims=True)
        self.planes = [_words(level >> b & 1) for b in range(PLANES)]

    def _highest(self, at: slice, rows: dict[str, np.ndarray]) -> np.ndarray:
        """The upper end of the score's interval, for each anchor and row."""
        count = np.zeros((len(self.ids[at]), len(rows["vec_id"])), np.int32)
        for b, plane in enumerate(self.planes):
            for w in range(plane.shape[1]):
                count += np.bitwise_count(plane[at, w, None] & rows["code"][None, :, w]).astype(np.int32) << b
        signed = 2 * (self.start[at] * rows["ones"] + self.step[at] * count) - self.total[at]
        along = np.maximum(np.abs(signed) - self.error[at], 0) / rows["length"]
        norm = self.norm[at, None]
        across = np.sqrt(np.maximum(norm ** 2 - along ** 2, 0))
        slack = 1 + 1e-9 * norm * (rows["rest"] + rows["scale"] * rows["length"])  # rounding
        return rows["scale"] * (signed + self.error[at]) + rows["rest"] * across + slack

    def _wanted(self, at: slice) -> np.ndarray:
        """The lowest score that can still enter a request of each anchor."""
        least = np.where(self.filled == self.k, np.maximum(self.score[:, -1], self.low), self.low).astype(float)
        least = np.append(least, np.inf)
        first, last = self.first[:-1][at], self.first[1:][at]
        return np.where(first < last, np.minimum.reduceat(least, first), np.inf)

    def _keep(self, anchor: np.ndarray, vec_id: np.ndarray, score: np.ndarray) -> None:
        """Enter scored rows into the requests whose band they meet."""
        times = self.first[anchor + 1] - self.first[anchor]
        pair = np.repeat(np.arange(len(anchor)), times)
        ask = self.first[anchor[pair]] + np.arange(len(pair)) - np.repeat(np.cumsum(times) - times, times)
        score, vec_id = score[pair], vec_id[pair]
        good = (score >= self.low[ask]) & (score <= self.high[ask])
        good &= (self.filled[ask] < self.k) | (score >= self.score[ask, -1])
        ask, score, vec_id = ask[good], score[good], vec_id[good]
        touched = np.unique(ask)
        old = np.arange(self.k) < self.filled[touched, None]
        ask = np.concatenate([ask, np.repeat(touched, self.filled[touched])])
        score = np.concatenate([score, self.score[touched][old]])
        vec_id = np.concatenate([vec_id, self.found[touched][old]])
        order = np.lexsort((vec_id, -score, ask))
        ask, score, vec_id = ask[order], score[order], vec_id[order]
        place = np.arange(len(ask)) - np.searchsorted(ask, ask)
        best = place < self.k
        self.score[ask[best], place[best]] = score[best]
        self.found[ask[best], place[best]] = vec_id[best]
        self.filled[touched] = np.minimum(np.searchsorted(ask, touched, "right") - np.searchsorted(ask, touched), self.k)

    def meet(self, frame: pd.DataFrame) -> None:
        rows = {c: frame[c].to_numpy() for c in ("vec_id", "label", "scale", "rest", "length")}
        rows["code"], x = _matrix(frame["code"], np.uint64), _matrix(frame["vector"], np.int64)
        rows["ones"] = np.bitwise_count(rows["code"]).sum(axis=1, dtype=np.int64)
        for a in range(0, len(self.ids), SLICE[0]):
            at = slice(a, a + SLICE[0])
            highest = self._highest(at, rows)
            other = (self.labels[at, None] == rows["label"]) != self.same_label
            highest[other | (self.ids[at, None] == rows["vec_id"])] = -np.inf
            first = min(FIRST, highest.shape[1])
            leaders = np.argpartition(highest, -first, axis=1)[:, -first:]
            for part in (leaders, None):
                reach = highest >= self._wanted(at)[:, None]
                if part is not None:
                    chosen = np.zeros_like(reach)
                    np.put_along_axis(chosen, part, True, 1)
                    reach &= chosen
                i, j = np.nonzero(reach & (highest > -np.inf))
                highest[i, j] = -np.inf
                for s in range(0, len(i), 1 << 16):
                    p, q = i[s:s + (1 << 16)] + a, j[s:s + (1 << 16)]
                    self._keep(p, rows["vec_id"][q], np.einsum("ij,ij->i", self.x[p], x[q]))

    def best(self) -> pd.DataFrame:
        ask, place = np.nonzero(np.arange(self.k) < self.filled[:, None])
        return pd.DataFrame({"anchor_id": self.ids[self.anchor[ask]], "positive_id": self.name[ask],
                             "vec_id": self.found[ask, place], "score": self.score[ask, place]})


def _scan(frames: Iterator[pd.DataFrame], k: int, same_label: bool) -> Iterator[pd.DataFrame]:
    """Search cell after cell; rows come sorted by cell, anchors first."""
    cell, anchors, search = None, [], None
    for frame in frames:
        for key, part in frame.groupby([*_CELL, "is_row"]):
            if key[:-1] != cell:
                if search:
                    yield search.best()
                cell, anchors, search = key[:-1], [], None
            if not key[-1]:
                anchors.append(part)
            elif anchors:
                search = search or _Search(pd.concat(anchors, ignore_index=True), k, same_label)
                for s in range(0, len(part), SLICE[1]):
                    search.meet(part[s:s + SLICE[1]])
    if search:
        yield search.best()


def _best_rows(codes: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``anchor_id, positive_id, rank, vec_id, score``: the first ``k`` rows for each request of ``anchors``."""
    spark = codes.sparkSession
    row_parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = -(-anchors.count() // ANCHOR_BLOCK)
    # rows meet only anchors of their own label where labels must agree
    kind = (F.col("label") if same_label else F.lit(0).cast("long")).alias("kind")
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(max(n, 1))).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))
    fields = ["vec_id", "label", "vector", "code", "scale", "rest", "length"]
    asks = anchors.schema["asks"].dataType
    both = anchors.select(kind, part(blocks).alias("anchor_part"), every(row_parts).alias("row_part"),
                          F.lit(False).alias("is_row"), *fields, "asks").union(
        codes.select(kind, every(blocks).alias("anchor_part"), part(row_parts).alias("row_part"),
                     F.lit(True).alias("is_row"), *fields, F.lit(None).cast(asks).alias("asks")))
    found = both.repartition(*_CELL).sortWithinPartitions(*_CELL, "is_row").mapInPandas(
        lambda f: _scan(f, k, same_label), "anchor_id long, positive_id long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its positives do.

    ``vectors`` has ``vec_id``, ``label`` (whole numbers) and ``vector`` (array of whole
    numbers, whose inner products must fit into 64 bits).  The score is the inner product
    with the anchor; higher scores come first, ties by smaller vec_id.  An anchor's
    positives are the first ``positives`` other rows of its label.  For each of them come
    the first ``negatives`` rows of other labels whose score is between ``low`` and
    ``high`` percent of the positive's: ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.

    Rows without vec_id, label or vector, with nulls in the vector, or with another length
    than most vectors take no part.  Of rows that share a vec_id the smallest counts, by label and vector.
    """
    whole = F.coalesce(F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0), F.lit(False))
    clean = vectors.where(whole & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), is_anchor.alias("is_anchor"),
        F.struct(F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector")).alias("row"))
    common = clean.groupBy(F.size("row.vector").alias("n")).count().orderBy(F.desc("count"), "n").head()
    single = (clean.where(F.size("row.vector") == (common.n if common else 0)).groupBy("vec_id")
              .agg(F.min("row").alias("row"), F.max("is_anchor").alias("is_anchor")))
    codes = stored(single.select("vec_id", "row.*").mapInPandas(_encode, _CODE), "one-bit-codes")
    chosen = codes.join(single.where("is_anchor").select("vec_id"), "vec_id", "left_semi")
    none = F.lit(None).cast("array<struct<id:long,low:long,high:long>>")
    found = stored(_best_rows(codes, chosen.withColumn("asks", none), positives, True), "positives")

    score = F.col("score").cast("decimal(20,0)")
    band = F.struct(F.col("vec_id").alias("id"), F.ceil(score * low / 100).cast("long").alias("low"),
                    F.floor(score * high / 100).cast("long").alias("high"))
    asks = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(band).alias("asks"))
    ranked = _best_rows(codes, chosen.join(asks, "vec_id"), negatives, False)
    scores = found.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return ranked.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, with components in steps of 1/256.

    The labels of every seventh row are moved on by one, so that some neighbours disagree in their label.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(finite).select(
        "vec_id", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return hard_negatives(rows, F.col("vec_id") % 100 == 0)
