"""Text probabilities by online logistic mixing of bit predictors, word after word.

A text is a sequence of lower-case words and one end mark.  Each is written as a code of
ten bits: words that training has more than once fall into 1,023 classes, all others
share code 0.  For every bit, predictors look up how often it was 0 or 1 so far: at all,
after the previous
code, the one before it, and both.  A mixer adds their votes on the
logistic scale with weights that depend on how many of these contexts were ever seen, and
a last table corrects the result.  Given its class, a word has its share of the class's
training tokens.  A word of code 0 is one of those seen once, or it is spelt: its bytes are
predicted bit by bit in the same way, after up to five bytes before them.

All counts cover all training texts.  Word counts are a Spark table, which grows with the
corpus; each word is spelt once, however many texts have it.  The bit counters are hashed
into tables sized by the number of words, up to ``MOST_SLOTS``.  Weights and corrections are
learned online by every task from its part of all training texts or words, and averaged.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.quality import held_out
from quire.llm.stored import stored
from quire.llm.words import LOWER, chunks, mix

ORDERS = (1, 2, 3, 5)           # bytes of context when a word is spelt
CODE_BITS = 10
CLASSES = (1 << CODE_BITS) - 1  # classes of the words seen more than once
MOST_SLOTS = 1 << 20            # counters of each predictor, at most
BLOCKS = 16                     # rows in which a task hands over its counters
CHUNK = 12 << 20                # characters whose words are looked up together
BATCH = 1 << 15                 # codes scored together, few enough for a processor's cache
STEPS = 33                      # points of the correction along the logistic scale

END = b"\n"                     # the end mark; no word has white space
_STEP = np.uint64(0x9E3779B97F4A7C15)


def tokens(text: str | None) -> list[bytes]:
    """Lower-case words of a text and the end mark."""
    return [*(text or "").encode("utf-8", "replace").translate(LOWER).split(), END]


def spelling(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all words with their closing blanks, one hashed context per byte and
    predictor, and where each word begins."""
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8).astype(np.int64)
    sizes = np.array([len(w) + 1 for w in words], np.int64)
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(data)) - np.repeat(starts, sizes)
    contexts, state = [], np.ones(len(data), np.uint64)
    for back in range(1, max(ORDERS) + 1):
        inside = np.flatnonzero(place >= back)
        state[inside] = state[inside] * _STEP + data[inside - back].astype(np.uint64) + np.uint64(1)
        if back in ORDERS:
            contexts.append(mix(state))
    return data, np.stack(contexts), starts


def sequence(codes: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word codes of all texts in order, one hashed context per code and predictor, and
    where each text begins."""
    data = np.frombuffer(b"".join(codes), np.uint16).astype(np.int64)
    sizes = np.array([len(c) // 2 for c in codes], np.int64)
    starts = np.cumsum(sizes) - sizes
    last = np.roll(data, 1) + 1
    last[starts] = 0
    second = np.roll(last, 1)
    second[starts] = 0
    last, second = last.astype(np.uint64), second.astype(np.uint64)
    both = mix(last * _STEP + second + np.uint64(1 << 20))
    return data, np.stack([np.zeros(len(data), np.uint64), mix(last + np.uint64(1)),
                           mix(second + np.uint64(1 << 21)), both]), starts


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class BitMixer:
    """Predicts codes of ``width`` bits from hashed contexts."""

    width: int
    counts: np.ndarray      # predictor x slot x bit
    weights: np.ndarray     # contexts seen x bit of the code x predictor
    correction: np.ndarray  # bits so far x step on the logistic scale

    @classmethod
    def untrained(cls, width: int, counts: np.ndarray) -> BitMixer:
        n = len(counts)
        return cls(width, counts, np.full((n + 1, width, n), 1.2 / n),
                   np.tile(_squash(np.linspace(-8, 8, STEPS)), (1 << width, 1)))

    def __getstate__(self) -> dict:
        """Sent to the tasks in half the size; very high counts keep their ratio."""
        most = np.maximum(self.counts.max(axis=2, keepdims=True) / 60_000, 1)
        return {"width": self.width, "counts": (self.counts / most).astype(np.float16),
                "weights": self.weights, "correction": self.correction}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state | {"counts": state["counts"].astype(np.float32)})

    @cached_property
    def _votes(self) -> np.ndarray:
        """What each counter says, on the logistic scale; predictors one after the other."""
        votes = np.log((self.counts[..., 1] + 0.3) / (self.counts[..., 0] + 0.3)).astype(np.float32)
        votes[(votes == 0) & self.counts.any(axis=2)] = 1e-30  # zero is for contexts never seen
        return votes.ravel()

    @staticmethod
    def places(data: np.ndarray, contexts: np.ndarray, width: int, bit: int, slots: int) -> tuple:
        """Counters for one bit of every code, the bits before it, and the bit."""
        before = (data >> (width - bit)) | (1 << bit)
        hashed = (contexts + before.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)) * _STEP
        return (hashed >> np.uint64(65 - slots.bit_length())).view(np.int64), before, (data >> (width - 1 - bit)) & 1

    @cached_property
    def _votes_of_others(self) -> np.ndarray:
        """The same per counter and bit, as if that bit had been counted once less.

        While learning, what a text itself has added must not help to predict it.
        """
        votes = np.empty((*self.counts.shape[:2], 2))
        for out, counts in zip(votes, self.counts):
            for bit in (0, 1):
                zero, one = (np.maximum(x.astype(float) - (b == bit), 0) for b, x in enumerate(counts.T))
                out[:, bit] = np.log((one + 0.3) / (zero + 0.3))
                out[(out[:, bit] == 0) & (zero + one > 0), bit] = 1e-30
        return votes.ravel()

    def _mix(self, votes: np.ndarray, bit: int) -> tuple:
        """Weighted sum of the votes, how many contexts were seen, and the sum's place on the scale."""
        seen = np.add.reduce((votes != 0).view(np.int8), axis=0, dtype=np.int64)
        x = np.einsum("kn,kn->n", np.ascontiguousarray(self.weights[:, bit].T).take(seen, axis=1), votes)
        np.minimum(np.maximum(x, -7.99, out=x), 7.99, out=x)
        return x, seen, (x + 8) * ((STEPS - 1) / 16)

    def learn(self, data: np.ndarray, contexts: np.ndarray, batch: int = 1000, rate: float = 1.0) -> None:
        """Go through the codes in order; after each batch, move weights and correction."""
        slots, kinds = self.counts.shape[1], len(self.weights)
        table = np.arange(len(contexts))[:, None] * (2 * slots)
        for a in range(0, len(data), batch):
            for bit in range(self.width):
                at, before, one = self.places(data[a:a + batch], contexts[:, a:a + batch], self.width, bit, slots)
                votes = self._votes_of_others.take(2 * at + (table + one))
                x, seen, step = self._mix(votes, bit)
                votes *= one - _squash(x)
                moves = np.stack([np.bincount(seen, v, kinds) for v in votes], axis=1)
                self.weights[:, bit] += rate * moves / (np.bincount(seen, minlength=kinds)[:, None] + 200)
                low = step.astype(np.int64)
                first = 1 << bit  # the bits so far, with a one before them, name the rows of this bit
                cell = (before - first) * STEPS + low + (step - low > 0.5)
                total, ones = np.bincount(cell), np.bincount(cell, one)
                met = np.flatnonzero(total)
                total, rows = total[met], self.correction[first:2 * first].reshape(-1)
                rows[met] += (ones[met] - total * rows[met]) / (total + 200)

    def log10(self, data: np.ndarray, contexts: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The log10 probability of each word or text that begins at ``starts``."""
        out = np.zeros(len(data))
        table = np.arange(len(contexts))[:, None] * self.counts.shape[1]
        for a in range(0, len(data), BATCH):
            part = slice(a, a + BATCH)
            for bit in range(self.width):
                at, before, one = self.places(data[part], contexts[:, part], self.width, bit, self.counts.shape[1])
                x, _, step = self._mix(self._votes.take(at + table), bit)
                low = step.astype(np.int64)
                step = step - low
                low += before * STEPS
                fine = self.correction.take(low) * (1 - step) + self.correction.take(low + 1) * step
                p = np.clip((fine + _squash(x)) / 2, 1e-5, 1 - 1e-5)
                out[part] += np.log10(np.where(one == 1, p, 1 - p))
        return np.add.reduceat(out, starts) if len(starts) else out


def _read(frame: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Codes, contexts and starts of the words (column ``word``) or texts (``codes``) of a frame."""
    column, view = ("word", spelling) if "word" in frame else ("codes", sequence)
    items = frame[column].tolist()
    size = np.cumsum([len(x) for x in items]) // (1 << 20)
    for part in np.split(np.arange(len(items)), np.flatnonzero(np.diff(size)) + 1):
        if len(part):
            yield view(items[part[0]:part[-1] + 1])


def _add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add arrays of one name, each given by its length and its entries other than zero."""
    total: dict[int, np.ndarray] = {}
    for frame in frames:
        for block, size, at, values in frame.itertuples(index=False):
            total.setdefault(block, np.zeros(size))[np.cumsum(np.frombuffer(at, np.int32))] += np.frombuffer(values, np.float32)
    yield from (_sparse(block, x) for block, x in total.items())


def _sparse(block: int, x: np.ndarray) -> pd.DataFrame:
    """An array as the steps between its entries other than zero, and these entries."""
    at = np.flatnonzero(x)
    return pd.DataFrame({"block": [block], "size": [len(x)], "at": [np.diff(at, prepend=0).astype(np.int32).tobytes()],
                         "values": [x[at].astype(np.float32).tobytes()]})


def _summed(rows: DataFrame, work) -> dict[int, np.ndarray]:
    """Sum of the arrays that ``work`` gives for each partition of ``rows``, by block."""
    schema = "block int, size int, at binary, values binary"
    found = rows.mapInPandas(work, schema).repartition(BLOCKS, "block").mapInPandas(_add_up, schema)
    out = {}
    for row in found.toLocalIterator():
        out[row.block] = np.zeros(row.size, np.float32)
        out[row.block][np.cumsum(np.frombuffer(row.at, np.int32))] = np.frombuffer(row["values"], np.float32)
    return out


def fit_mixer(rows: DataFrame, width: int, predictors: int, size: int) -> BitMixer:
    """A mixer for the words (column ``word``) or texts (``codes``) of ``rows``.

    ``size`` is about the number of different contexts.  All rows teach the counts, the
    weights and the correction.
    """
    slots = min(MOST_SLOTS, 1 << max(14, int(size).bit_length()))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(predictors * slots * 2, np.int64)
        for frame in frames:
            for data, contexts, _ in _read(frame):
                for bit in range(width):
                    at, _, one = BitMixer.places(data, contexts, width, bit, slots)
                    for i in range(predictors):
                        np.add.at(counts, (i * slots + at[i]) * 2 + one, 1)
        if counts.any():
            yield from (_sparse(i, x) for i, x in enumerate(np.split(counts, BLOCKS)))

    blocks = _summed(rows, count)
    none = np.zeros(predictors * slots * 2 // BLOCKS, np.float32)
    counts = np.concatenate([blocks.pop(i, none) for i in range(BLOCKS)])
    start = BitMixer.untrained(width, counts.reshape(predictors, slots, 2))
    shared = rows.sparkSession.sparkContext.broadcast(start)

    def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, n = BitMixer(width, shared.value.counts, start_weights.copy(), start_correction.copy()), 0
        for frame in frames:
            for data, contexts, _ in _read(frame):
                own.learn(data, contexts)
                n += len(data)
        if n:
            yield _sparse(0, np.concatenate([[n], n * own.weights.ravel(), n * own.correction.ravel()]))

    start_weights, start_correction = start.weights, start.correction
    learned = _summed(rows, learn).get(0)
    shared.destroy()
    if learned is None:
        return start
    learned = learned[1:] / learned[0]
    cut = start.weights.size
    return BitMixer(width, start.counts, learned[:cut].reshape(start.weights.shape),
                    learned[cut:].reshape(start.correction.shape))


def _distinct(texts: list[str | None]) -> tuple[list[bytes], list[np.ndarray]]:
    """Distinct tokens of ``texts`` and each text's tokens as places in that list."""
    codes: dict[bytes, int] = {}
    texts = [tokens(t) for t in texts]
    found = [np.fromiter((codes.setdefault(w, len(codes)) for w in ws), np.int64, len(ws)) for ws in texts]
    return list(codes), found


def _count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per chunk the words it needs and how often its training texts have them."""
    for frame in frames:
        for chunk, part in frame.groupby("chunk", sort=False):
            texts, learn = part["text"].tolist(), part["learn"].to_numpy(bool)
            for a, b in chunks(texts, 8 << 20):
                words, found = _distinct(texts[a:b])
                taken = [f for f, use in zip(found, learn[a:b]) if use]
                times = np.bincount(np.concatenate(taken), minlength=len(words)) if taken else 0
                yield pd.DataFrame({"chunk": chunk, "word": words, "times": times})


def _encode(texts: pd.DataFrame, known: pd.DataFrame, classes: np.ndarray, again: float, size: int,
            kinds: int) -> pd.DataFrame:
    """Codes of every text, and the log10 probability of its words given their codes.

    ``classes`` has the training tokens of every code, ``again`` is the chance that a word
    of code 0 is one of those seen once.
    """
    place = {w: i for i, w in enumerate(known["word"])}
    times, spelt = known["times"].to_numpy(np.int64), known["spelt"].to_numpy(float)
    out = []
    column = texts["text"].tolist()
    for a, b in chunks(column, 4 << 20):
        words, found = _distinct(column[a:b])
        at = np.array([place[w] for w in words])
        seen = times[at]
        code = np.where(seen > 1, [zlib.crc32(w) % CLASSES + 1 for w in words], 0)
        rare = (1 - again) * 10 ** spelt[at] + np.where(seen == 1, again / max(1, classes[0]), 0)
        inner = np.where(seen > 1, np.log10(np.maximum(seen, 1) / np.maximum(classes[code], 1)),
                         np.where(rare > 1e-300, np.log10(np.maximum(rare, 1e-300)), spelt[at] + np.log10(1 - again)))
        base = np.log10((seen + 1) / (size + kinds + 1))
        length = np.array([len(w) + 1 for w in words])
        out += [(len(f), int((seen[f] > 0).sum()), base[f].sum(), inner[f].sum(), int(length[f].sum()),
                 code[f].astype(np.uint16).tobytes()) for f in found]
    frame = pd.DataFrame(out, columns=["n_tokens", "n_known", "base_score", "inner", "bytes", "codes"])
    return pd.concat([texts[["doc_id", "held_out"]].reset_index(drop=True), frame], axis=1)


def score_texts(docs: DataFrame) -> DataFrame:
    """Probability of every text under a model learned from those not ``held_out``.

    ``docs`` needs ``doc_id``, ``text`` and ``held_out`` (boolean).  Returns per row
    ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (log10 probability by word
    counts plus one), ``score`` (by the mixed model) and ``bits_per_byte``, the score
    as bits for each byte of its tokens.  A null or empty text is an end only.
    """
    docs = _chunked(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                                F.coalesce("held_out", F.lit(False)).alias("held_out")))
    counted = stored(docs.select("chunk", "text", (~F.col("held_out")).alias("learn")).mapInPandas(
        _count, "chunk long, word binary, times long"), "token-counts", "zstd")
    words = stored(counted.groupBy("word").agg(F.sum("times").alias("times")), "word-counts", "zstd")
    seen = words.where("times > 0")
    size, kinds = seen.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).head()
    speller = docs.sparkSession.sparkContext.broadcast(fit_mixer(
        seen.select("word"), 8, len(ORDERS), 4 * kinds))

    def spell(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rare = frame["times"].to_numpy() <= 1
            spelt = np.zeros(len(frame))
            if rare.any():
                spelt[rare] = np.concatenate([speller.value.log10(*x) for x in _read(frame[rare])])
            yield frame.assign(spelt=spelt)

    code = F.when(F.col("times") > 1, F.crc32("word") % CLASSES + 1).otherwise(0)
    classes, twice = np.zeros(CLASSES + 1), 0
    for row in seen.groupBy(code.alias("code")).agg(
            F.sum("times").alias("n"), F.count_if(F.col("times") == 2).alias("twice")).collect():
        classes[row.code] = row.n
        twice += row.twice
    again = (2 * twice + 1) / (2 * twice + classes[0] + 2)
    known = counted.select("chunk", "word").join(
        words.mapInPandas(spell, "word binary, times long, spelt float"), "word")
    coded = stored(docs.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInPandas(
        lambda t, k: _encode(t, k, classes, again, size, kinds),
        "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, inner double, bytes long, codes binary"),
        "coded-texts", "zstd")
    reader = docs.sparkSession.sparkContext.broadcast(fit_mixer(
        coded.where("not held_out").select("codes"), CODE_BITS, 4, size))

    def follow(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                score = np.concatenate([reader.value.log10(*x) for x in _read(frame)])
                yield frame.drop(columns=["inner", "codes"]).assign(score=frame["inner"] + score)

    scored = coded.mapInPandas(
        follow, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, bytes long, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(size).cast("long").alias("train_tokens"),
                         "base_score", "score", (-F.col("score") * np.log2(10) / F.col("bytes")).alias("bits_per_byte"))


def _chunked(docs: DataFrame) -> DataFrame:
    """Add ``chunk``: neighbours by doc_id, about ``CHUNK`` characters together.

    Tables are mostly stored in the order of their ids, so a task's texts fall into few
    chunks.  A stretch of ids with more text than that is split by a hash.
    """
    length = F.coalesce(F.length("text"), F.lit(0)) + 100
    total, low, high = docs.agg(F.sum(length), F.min("doc_id"), F.max("doc_id")).head()
    width = max(1, ((high or 0) - (low or 0)) // max(1, (total or 0) // CHUNK) + 1)
    docs = docs.withColumn("stretch", F.coalesce(F.floor((F.col("doc_id") - (low or 0)) / width), F.lit(-1)))
    pieces = stored(docs.groupBy("stretch").agg(F.ceil(F.sum(length) / (1.5 * CHUNK)).alias("pieces")), "stretches")
    piece = F.pmod(F.xxhash64("doc_id", "text"), F.col("pieces"))
    return docs.join(pieces, "stretch").select(
        "doc_id", "text", "held_out", (F.col("stretch") * (1 << 20) + piece).alias("chunk"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document, learned from six sevenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs.select("doc_id", "text", held_out(F.col("doc_id"), 7, 2).alias("held_out")))
