"""Token ids in grammar-compressed shards that can be read from any position.

Documents are tokenised in the order of their ids, or another one that the caller
gives, and their tokens are cut into shards.  Within a shard, frequent pairs of neighbouring symbols are replaced by a
new symbol, again and again (Re-Pair).  A shard is one row of a Parquet table:

    part, shard      place in the order of all shards
    doc_ids, sizes   its documents and their numbers of tokens
    left, right      the two symbols of each rule; rule k makes symbol ``first + k``
    lengths          number of tokens that each rule stands for
    symbols          the compressed sequence
    first            smallest symbol that is a rule, above every token id

``lengths`` lets a reader find a position without decoding what lies before it.
"""

from __future__ import annotations

import os
import string
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.llm.stored import bound_batches
from quire.session import scratch_path

SHARD_TOKENS = 1 << 20      # a shard is closed once it has so many
MOST_WORDS = 1_000_000      # forget all words once an encoder knows more
LEAST_COUNT = 16            # a pair must occur so often to become a rule
LEAST_GAIN = 0.02           # stop when a round shortens the sequence by less
_MARKS = string.punctuation.encode()
_SCHEMA = ("part int, shard int, first int, n_tokens long, doc_ids array<long>, sizes array<int>, "
           "left binary, right binary, lengths binary, symbols binary")


class _Codes(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __missing__(self, key: bytes) -> int:
        self[key] = code = len(self)
        return code


class _Letters(dict):
    """What a tokenizer's model reads for each letter; a line feed for a letter that is cut into pieces."""

    def __init__(self, tokenizer):
        self._normalizer, self._splitter = tokenizer.normalizer, tokenizer.pre_tokenizer

    def __missing__(self, code: int) -> str:
        text = self._normalizer.normalize_str(chr(code)) if self._normalizer else chr(code)
        pieces = self._splitter.pre_tokenize_str(text) if self._splitter else [(text, None)]
        self[code] = read = pieces[0][0] if len(pieces) == 1 else "\n"
        return read


class WordEncoder:
    """Token ids of texts, with each distinct word encoded once.

    For tokenizers that ignore letter case, never join text across white space, keep
    runs of letters, and of punctuation, whole and mark the last token of every run of letters with
    ``</w>``.  Then the ids of a text are those of its words in turn, and punctuation after
    a letter or digit keeps its own ids.  Letters are read one by one once they are composed, so
    words of letters only go to the model without the steps before it.  Special tokens such as
    ``<|endoftext|>`` are found by their exact letters, so words that hold one in any case
    keep theirs.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._letters = _Letters(self._tokenizer)
        self._letters[ord(" ")] = " "
        self._model = Tokenizer.from_file(path)
        self._model.normalizer, self._model.pre_tokenizer = None, WhitespaceSplit()
        self._special = [t.content.lower().encode("utf-8") for t in self._tokenizer.get_added_tokens_decoder().values()]
        self.first_rule = self._tokenizer.get_vocab_size()
        self._last = np.zeros(self.first_rule, bool)
        self._last[[i for token, i in self._tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self._codes = _Codes()
        self._ids = np.zeros(0, np.int32)
        self._starts, self._sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)  # of each word in _ids

    def _keep(self, codes: list[int], ids: np.ndarray, sizes: np.ndarray) -> None:
        """Remember ``ids``, which are those of the words numbered ``codes`` in turn."""
        self._starts[codes] = len(self._ids) + np.cumsum(sizes) - sizes
        self._sizes[codes] = sizes
        self._ids = np.concatenate([self._ids, ids])

    def _ids_of(self, codes: np.ndarray) -> np.ndarray:
        """The ids of the words numbered ``codes`` in turn."""
        n = self._sizes[codes]
        return self._ids[np.arange(n.sum()) + np.repeat(self._starts[codes] - np.cumsum(n) + n, n)]

    def _encode_words(self, words: list[str], codes: list[int]) -> None:
        """Encode words; those of letters only many at a time."""
        plain = [i for i, w in enumerate(words) if w.isalpha() and unicodedata.is_normalized("NFC", w)]
        read = dict(zip(plain, " ".join([words[i] for i in plain]).translate(self._letters).split(" ")))
        plain = [i for i in plain if "\n" not in read[i]]
        left = sorted(set(range(len(words))).difference(plain))
        found, kept, sizes = [], [], []
        for a in range(0, len(plain), 500):
            part = plain[a:a + 500]
            ids = np.array(self._model.encode(" ".join([read[i] for i in part]), add_special_tokens=False).ids, np.int32)
            ends = np.flatnonzero(self._last[ids]) + 1
            if len(ends) == len(part):
                found.append(ids)
                sizes.append(np.diff(ends, prepend=0))
                kept += part
            else:
                left += part
        for a in range(0, len(left), 1000):
            part = left[a:a + 1000]
            ids = [e.ids for e in self._tokenizer.encode_batch_fast([words[i] for i in part], add_special_tokens=False)]
            found.append(np.array([i for x in ids for i in x], np.int32))
            sizes.append(np.array([len(x) for x in ids], np.int64))
            kept += part
        if kept:
            self._keep([codes[i] for i in kept], np.concatenate(found), np.concatenate(sizes))

    def _ends_run(self, stem: bytes) -> bool:
        """Whether ``stem`` ends in a letter or digit, so that punctuation after it stays apart."""
        if stem[-1] < 128:
            return stem[-1:].isalnum()
        last = stem.decode("utf-8")[-1]
        return last.isalpha() and self._letters[ord(last)] != "\n"

    def _add(self, known: int) -> None:
        """Encode the words numbered from ``known`` on."""
        codes, whole, ended, parts = self._codes, [], [], []
        words = list(codes)[known:]
        text = b" ".join(words).lower()
        special = [t for t in self._special if t in text]
        for code, word in enumerate(words, known):
            stem = word.rstrip(_MARKS)
            if len(stem) in (0, len(word)) or not self._ends_run(stem) or special and any(t in word.lower() for t in special):
                whole.append(code)
            else:
                ended.append(code)
                parts += codes[stem], codes[word[len(stem):]]
        whole += range(known + len(words), len(codes))  # stems and marks that no text had by themselves
        words = list(codes)[known:]
        new = np.zeros(len(words), np.int64)
        self._starts, self._sizes = np.concatenate([self._starts, new]), np.concatenate([self._sizes, new])
        self._encode_words([words[code - known].decode("utf-8") for code in whole], whole)
        if ended:
            self._keep(ended, self._ids_of(np.array(parts)), self._sizes[parts].reshape(-1, 2).sum(axis=1))

    def _lower(self, text: str | None) -> bytes:
        """A text in lower case, but the words with a special token as they are."""
        data = (text or "").encode("utf-8", "replace")
        lower = data.lower()
        if any(t in lower for t in self._special):
            return b" ".join([own if any(t in word for t in self._special) else word
                              for own, word in zip(data.split(), lower.split())])
        return lower

    def encode(self, texts: list[str | None], end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts``, each closed by ``end``, and the number of ids of each."""
        if len(self._codes) > MOST_WORDS:
            self._forget()
        words = pc.ascii_split_whitespace(pa.array([self._lower(t) for t in texts], pa.large_string()))
        found = words.flatten().dictionary_encode()
        known, distinct = len(self._codes), found.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        codes = np.fromiter(map(self._codes.__getitem__, distinct), np.int64, len(distinct))
        if len(self._codes) > known:
            self._add(known)
        flat = codes[found.indices.to_numpy()]
        stops = np.cumsum(np.append(0, self._sizes[flat]))[np.cumsum(words.value_lengths().to_numpy())]
        sizes = np.diff(stops, prepend=0) + 1
        out = np.full(sizes.sum(), end, np.int32)
        body = np.ones(len(out), bool)
        body[np.cumsum(sizes) - 1] = False
        out[body] = self._ids_of(flat)
        return out, sizes


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python process."""
    return WordEncoder(path)


def compress(tokens: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, and left part, right part and token count of each rule.

    A round replaces all frequent pairs at once; where chosen pairs overlap, every
    second one from the left is taken.
    """
    now, rules, lengths, made = tokens.astype(np.int64), [], [np.ones(first, np.int64)], first
    owner = np.zeros(1 << 19, np.int64)
    while len(now) > 1:
        keys = now[:-1] << 32 | now[1:]
        which = (keys * 0x9E3779B97F4A7C1 >> 20) & 0x7FFFF  # a number for each distinct pair
        owner[which] = keys
        other = np.flatnonzero(owner[which] != keys)
        which[other] = len(owner) + np.unique(keys[other], return_inverse=True)[1]
        counts = np.bincount(which)
        maybe = np.flatnonzero(counts[which] >= LEAST_COUNT)
        if not len(maybe):
            break
        run = np.concatenate([[True], np.diff(maybe) > 1])
        offset = np.arange(len(maybe)) - np.maximum.accumulate(np.where(run, np.arange(len(maybe)), 0))
        take = offset % 2 == 0
        at = maybe[take]
        if len(at) < LEAST_GAIN * len(now):
            break
        place = np.full(len(counts), -1)
        place[which[at]] = at
        used = np.flatnonzero(place >= 0)
        names = np.cumsum(place >= 0)[which[at]] - 1
        left, right = now[place[used]], now[place[used] + 1]
        size = np.concatenate(lengths)
        rules.append((left, right))
        lengths.append(size[left] + size[right])
        now[at] = made + names
        keep = np.ones(len(now), bool)
        keep[at + 1] = False
        now, made = now[keep], made + len(used)
    left, right = (np.concatenate([r[i] for r in rules] or [np.zeros(0)]).astype(np.int32) for i in (0, 1))
    return now.astype(np.int32), left, right, np.concatenate(lengths)[first:].astype(np.int32)


def expand(symbols: np.ndarray, left: np.ndarray, right: np.ndarray, first: int) -> np.ndarray:
    """The tokens that ``symbols`` stand for."""
    while (rule := symbols >= first).any():
        at = np.cumsum(rule + 1) - rule - 1
        out = np.empty(len(symbols) + int(rule.sum()), np.int32)
        out[at] = symbols
        k = symbols[rule] - first
        out[at[rule]], out[at[rule] + 1] = left[k], right[k]
        symbols = out
    return symbols


def read_tokens(shard: dict, start: int, stop: int) -> np.ndarray:
    """Tokens ``start`` to ``stop`` of one shard row, decoding only the symbols that cover them."""
    left, right, lengths, symbols = (np.frombuffer(shard[c], np.int32) for c in ("left", "right", "lengths", "symbols"))
    first = shard["first"]
    ends = np.cumsum(np.where(symbols < first, 1, np.append(lengths, 1)[np.maximum(symbols - first, -1)]))
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    before = int(ends[a - 1]) if a else 0
    return expand(symbols[a:b], left, right, first)[start - before:stop - before]


def _write(frames: Iterator[pd.DataFrame], tokenizer: str, end: int) -> Iterator[pd.DataFrame]:
    encoder, part, shard = _encoder(tokenizer), TaskContext.get().partitionId(), 0
    ids, tokens, sizes, held = [], [], [], 0

    def row() -> pd.DataFrame:
        symbols, left, right, lengths = compress(np.concatenate(tokens), encoder.first_rule)
        return pd.DataFrame({
            "part": part, "shard": shard, "first": encoder.first_rule, "n_tokens": held, "doc_ids": [ids],
            "sizes": [np.concatenate(sizes)], "left": [left.tobytes()], "right": [right.tobytes()],
            "lengths": [lengths.tobytes()], "symbols": [symbols.tobytes()]})

    for frame in frames:
        texts = frame["text"].tolist()
        numbers = [None if pd.isna(i) else int(i) for i in frame["doc_id"]]
        for a in range(0, len(texts), 1024):
            out, n = encoder.encode(texts[a:a + 1024], end)
            ids, held = ids + numbers[a:a + 1024], held + len(out)
            tokens.append(out)
            sizes.append(n)
            if held >= SHARD_TOKENS:
                yield row()
                ids, tokens, sizes, held, shard = [], [], [], 0, shard + 1
    if ids:
        yield row()


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end: int = 1,
                       order: list[Column] | None = None) -> None:
    """Write the token ids of every whole text to ``path``, in ascending order of ``order`` or else of ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``; ``tokenizer`` is a tokenizer file that all
    executors can open.  Each document is closed by the id ``end``; a null or empty
    text has that id only.  Rows without doc_id come first unless ``order`` is given.
    """
    order = order or [F.col("doc_id").cast("long")]
    places = [f"place{i}" for i in range(len(order))]
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *[c.alias(p) for c, p in zip(order, places)])
     .repartitionByRange(*places).sortWithinPartitions(*places, "doc_id", F.xxhash64("text")).select("doc_id", "text")
     .mapInPandas(lambda f: _write(f, tokenizer, end), _SCHEMA).write.option("compression", "zstd").parquet(path))


def _digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for row in frame.to_dict("records"):
            left, right, symbols = (np.frombuffer(row[c], np.int32) for c in ("left", "right", "symbols"))
            tokens = expand(symbols, left, right, row["first"]).astype("<u4")
            stops = np.cumsum(row["sizes"])
            starts = stops - row["sizes"]
            yield pd.DataFrame({
                "doc_id": pd.array([None if pd.isna(i) else int(i) for i in row["doc_ids"]], "Int64"),
                "start": starts + row["before"], "n_tokens": row["sizes"],
                "ids_crc32": [zlib.crc32(tokens[a:b].tobytes()) for a, b in zip(starts, stops)]})


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read shards back: per document its first position among all tokens, its number
    of tokens and the checksum of its ids as little-endian 32-bit integers."""
    shards = spark.read.parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("inside"))
    starts = starts.join(parts, "part").select("part", "shard", (F.col("offset") + F.col("inside")).alias("before"))
    return (shards.drop("n_tokens", "lengths").join(starts, ["part", "shard"])
            .mapInPandas(_digest, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None, order: list[Column] | None = None) -> DataFrame:
    """Write ``docs`` as token shards on shared storage, sorted by ``order`` or else ``doc_id``, and return their index."""
    bound_batches(docs.sparkSession)
    path = scratch_path(docs.sparkSession, "token-shards")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    write_token_shards(docs, path, os.path.join(folder, "word_bpe_49k.json"), order=order)
    return token_index(docs.sparkSession, path)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place and checksum in the token shards."""
    return tokenize_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
