"""Benchmark decontamination: find passages of test items inside documents.

Every run of ``window`` consecutive words of a test item is a pattern of one
Aho-Corasick automaton, so each document is scanned once however many items
there are.  Texts are normalised to lower-case words with single spaces; the
place of every word in the original text is kept, so hits map back to it.

The benchmark is a bounded input: its texts are gathered in blocks of at most
``block_bytes``, each with an automaton of its own that every task builds for
itself, and documents pass one block after the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.stored import stored
from quire.llm.words import LOWER

# Bytes that belong to words once letters are in lower case; all others separate.
_WORD = bytes(b for b in range(256) if chr(b).isdigit() and b < 128 or 97 <= b <= 122 or b >= 128)
_NORMAL = bytes(b if b in _WORD else 32 for b in LOWER)

_HITS = "_first array<int>, _last array<int>, _items array<string>"
_automaton: tuple[int, ahocorasick.Automaton] | None = None


def words(text: str | None) -> list[bytes]:
    """Lower-case runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").translate(_NORMAL).split()


def _patterns(items: list[tuple[str | None, str | None]], window: int) -> dict[str, set[str | None]]:
    """Each window of the items as searchable text, with the items that hold it."""
    found: dict[str, set[str | None]] = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            key = b" ".join([b"", *w[i:i + window], b""]).decode("latin-1")
            found.setdefault(key, set()).add(item)
    return found


def _automaton_of(patterns) -> ahocorasick.Automaton:
    """The automaton of a broadcast pattern table, built once in each worker process."""
    global _automaton
    if _automaton is None or _automaton[0] != patterns.id:
        built = ahocorasick.Automaton()
        for key, items in patterns.value.items():
            built.add_word(key, (key.count(" ") - 1, tuple(items)))
        built.make_automaton()
        _automaton = patterns.id, built
    return _automaton[1]


class Patterns:
    """A broadcast pattern table with an id that tells tables apart in a worker."""

    def __init__(self, spark: SparkSession, table: dict[str, set[str | None]]):
        named = sorted((key, sorted(map(repr, items))) for key, items in table.items())
        self.id = hashlib.sha256(repr(named).encode()).hexdigest()
        self.empty = not table
        self._table = spark.sparkContext.broadcast(table)

    @property
    def value(self) -> dict[str, set[str | None]]:
        return self._table.value


def _scan(frames: Iterator[pd.DataFrame], patterns: Patterns) -> Iterator[pd.DataFrame]:
    """Add the word ranges and items that one automaton finds to those found before."""
    automaton = None if patterns.empty else _automaton_of(patterns)
    for frame in frames:
        found = []
        for text, first, last, items in zip(frame["text"], frame["_first"], frame["_last"], frame["_items"]):
            first, last, items = list(first), list(last), set(items)
            w = words(text) if automaton else []
            if w:
                ends, seen = None, set()
                for at, (n, owners) in automaton.iter(b" ".join([b"", *w, b""]).decode("latin-1")):
                    if ends is None:
                        ends = np.cumsum([len(x) + 1 for x in w])
                    end = int(np.searchsorted(ends, at))
                    first.append(end - n + 1)
                    last.append(end)
                    if owners not in seen:
                        seen.add(owners)
                        items.update(o for o in owners if o is not None)
            found.append((first, last, sorted(items)))
        frame["_first"], frame["_last"], frame["_items"] = zip(*found) if found else ([], [], [])
        yield frame


def _report(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        out = []
        for text, first, last, items in zip(frame["text"], frame["_first"], frame["_last"], frame["_items"]):
            data = (text or "").encode("utf-8", "replace")
            w = np.frombuffer((b" " + data + b" ").translate(_NORMAL), np.uint8) != 32
            edges = np.flatnonzero(w[1:] != w[:-1])
            starts, ends = edges[0::2], edges[1::2]
            steps = np.zeros(len(starts) + 1, np.int64)
            np.add.at(steps, np.asarray(first, np.int64), 1)
            np.add.at(steps, np.asarray(last, np.int64) + 1, -1)
            hit = np.concatenate([[False], np.cumsum(steps[:-1]) > 0, [False]])
            turns = np.flatnonzero(hit[1:] != hit[:-1])
            spans = [(len(data[:starts[a]].decode("utf-8")), len(data[:ends[b - 1]].decode("utf-8")))
                     for a, b in zip(turns[0::2], turns[1::2])]
            out.append((len(starts), int(hit.sum()), len(items),
                        hashlib.sha256(",".join(items).encode()).hexdigest(),
                        [a for a, _ in spans], [b for _, b in spans]))
        columns = ["n_words", "n_hit", "n_items", "items_sha256", "_from", "_to"]
        yield pd.concat([frame, pd.DataFrame(out, columns=columns, index=frame.index)], axis=1)


def find_contamination(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None,
                       window: int = 10, block_bytes: int = 64 << 20) -> DataFrame:
    """Mark the documents that hold passages of ``benchmark``.

    ``docs`` needs ``text``, ``benchmark`` needs ``item_id`` and ``text``.  A word
    of a document is hit when it lies in ``window`` consecutive words that some
    item has too; an item with fewer words counts as a whole.  Returns the columns
    named in ``keep`` (``doc_id`` if not given) and ``n_words``, ``n_hit``,
    ``n_items`` (items found), ``items`` (their ids), ``items_sha256`` (of the ids,
    sorted as strings and joined by commas), ``contaminated`` (any word hit) and
    ``spans``: start and end of each hit passage, in characters of the original text.

    Null and wordless texts are never contaminated, null and wordless items match
    nothing, and passages of an item without id count as hit but name no item.
    """
    spark = docs.sparkSession
    keep = ["doc_id"] if keep is None else keep
    row = F.struct(*[F.col(c) for c in keep]).alias("_row")
    now = docs.select(row, "text", *[F.expr(f"cast(array() as {kind}) as {name}") for name, kind in
                                     (x.split() for x in _HITS.split(", "))])
    kind = now.schema["_row"].dataType.simpleString()
    schema = f"_row {kind}, text string, {_HITS}"
    benchmark = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    blocks: list[list] = [[]]
    size = 0
    for item in benchmark.orderBy("item_id", "text").toLocalIterator():
        size += len(item.text or "")
        if size > block_bytes and blocks[-1]:
            blocks.append([])
            size = len(item.text or "")
        blocks[-1].append(tuple(item))
    for block in blocks[:-1]:
        patterns = Patterns(spark, _patterns(block, window))
        now = stored(now.mapInPandas(lambda f, p=patterns: _scan(f, p), schema), "scanned")
    patterns = Patterns(spark, _patterns(blocks[-1], window))
    found = now.mapInPandas(lambda f: _report(_scan(f, patterns)),
                            f"{schema}, n_words long, n_hit long, n_items long, items_sha256 string, "
                            "_from array<int>, _to array<int>")
    return found.select(
        *[F.col("_row")[c].alias(c) for c in keep], "n_words", "n_hit", "n_items", "items_sha256",
        (F.col("n_hit") > 0).alias("contaminated"), F.col("_items").alias("items"),
        F.arrays_zip(F.col("_from").alias("start"), F.col("_to").alias("end")).alias("spans"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words repeat benchmark passages, and of which items."""
    return find_contamination(spark.read.parquet(f"{data_dir}/documents.parquet"),
                              spark.read.parquet(f"{data_dir}/benchmark.parquet")).drop("items")
