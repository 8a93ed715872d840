"""Near-duplicate texts: an exact Jaccard join of word-shingle sets.

Equal sets are joined first and go on as one.  Every set is then written to the
index lists of its rarest shingles: two sets that are similar enough meet in at
least one of them.  Relations between sets save most of the comparisons:

* A list is ordered by the position of its shingle within each set.  Positions
  bound the possible overlap, so whole stretches of a list are skipped.
* A set takes over the answers of a similar one: it is compared with a few possible
  partners first, and once linked it needs no comparison with the sets linked there.
  Only pairs that are still apart after that are looked for in the whole lists.

So a group of many near copies costs a few comparisons per copy, and still no
link between different groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.components import connected_components
from quire.llm.stored import stored
from quire.llm.words import mix, shingle_sets

COUNTERS = 1 << 20      # shared counters of shingle frequency; they only order the shingles
BLOCKS = 16             # rows in which a task hands over its counters
SLOTS = 1 << 26         # bits that mark the texts whose whole sets are compared
SKETCH_BITS = 2048      # of the sketch that is compared before whole sets
PARTNERS = 8            # pairs a set proposes in one list before answers are taken over

_PAIR = ["a", "b"]
_ENTRY = ["token", "set_id", "size", "pos", "sketch1", "sketch2"]
_LIST = "token long, set_id long, size int, pos int, sketch1 long, sketch2 long"


def _set_id(tokens: np.ndarray) -> np.int64:
    return mix(mix(tokens + np.uint64(1)).sum(keepdims=True)).view(np.int64)[0] if len(tokens) else np.int64(0)


def _parity(tokens: np.ndarray, bits: int) -> np.ndarray:
    """Whether an odd number of shingles falls on each bit.  Two sets differ in at least
    as many shingles as their sketches differ in bits."""
    return np.packbits(np.bincount((tokens >> np.uint64(40)).view(np.int64) % bits, minlength=bits).astype(np.uint8) & 1)


def _describe(frames: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    """Per text its set's id and size; at the end the task's shingle counts."""
    counts = np.zeros(COUNTERS, np.uint32)
    for frame in frames:
        ids, sizes = [], []
        for tokens in shingle_sets(frame["text"].tolist(), width):
            ids.append(_set_id(tokens))
            sizes.append(len(tokens))
            np.add.at(counts, (tokens % np.uint64(COUNTERS)).view(np.int64), 1)
        yield pd.DataFrame({"doc_id": frame["doc_id"], "n_shingles": sizes, "set_id": ids,
                            "block": None, "counts": None})
    if counts.any():
        yield pd.DataFrame({"doc_id": None, "n_shingles": None, "set_id": None, "block": range(BLOCKS),
                            "counts": [x.tobytes() for x in np.split(counts, BLOCKS)]})


def _add_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total: dict[int, np.ndarray] = {}
    for frame in frames:
        for block, counts in zip(frame["block"], frame["counts"]):
            part = np.frombuffer(counts, np.uint32).astype(np.int64)
            total[block] = total[block] + part if block in total else part
    yield pd.DataFrame({"block": list(total), "counts": [x.tobytes() for x in total.values()]})


def _frequency_classes(described: DataFrame) -> np.ndarray:
    """The binary logarithm of each counter's total, one byte each."""
    rows = (described.where("block is not null").select("block", "counts").repartition(BLOCKS, "block")
            .mapInPandas(_add_counts, "block int, counts binary").collect())
    total = np.zeros((BLOCKS, COUNTERS // BLOCKS))
    for block, counts in rows:
        total[block] = np.frombuffer(counts, np.int64)
    return np.log2(total.ravel() + 1).astype(np.uint8)


def _entries(frames: Iterator[pd.DataFrame], width: int, percent: int, classes) -> Iterator[pd.DataFrame]:
    """List entries of each set: its rarest shingles, as many as a similar set cannot lack."""
    known: set[int] = set()
    for frame in frames:
        out = []
        for tokens in shingle_sets(frame["text"].tolist(), width):
            set_id = _set_id(tokens)
            if not len(tokens) or set_id in known:
                continue
            known.add(set_id)
            n = len(tokens)
            rank = (classes.value[(tokens % np.uint64(COUNTERS)).view(np.int64)].astype(np.uint64)
                    << np.uint64(56)) | (tokens >> np.uint64(8))
            first = n + 1 - -(-percent * n // 100)
            head = np.sort(np.partition(rank, first - 1)[:first] if first < n else rank)
            sketch = _parity(tokens, 128).view(np.int64)
            out.append((head.view(np.int64), set_id, n, sketch[0], sketch[1]))
        if out:
            heads, ids, sizes, s1, s2 = zip(*out)
            times = [len(h) for h in heads]
            yield pd.DataFrame({
                "token": np.concatenate(heads), "set_id": np.repeat(ids, times),
                "size": np.repeat(sizes, times), "pos": np.concatenate([np.arange(t) for t in times]),
                "sketch1": np.repeat(s1, times), "sketch2": np.repeat(s2, times)})


def _whole_lists(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Regroup frames sorted by token so that no list is cut; lists of one are left out."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        token = frame["token"].to_numpy()
        cut = np.searchsorted(token, token[-1]) if len(token) else 0
        if cut or held and len(token) and held[-1]["token"].iat[-1] != token[0]:
            yield _shared(pd.concat([*held, frame[:cut]], ignore_index=True))
            held = []
        held.append(frame[cut:])
    if held:
        yield _shared(pd.concat(held, ignore_index=True))


def _shared(frame: pd.DataFrame) -> pd.DataFrame:
    token, set_id = frame["token"].to_numpy(), frame["set_id"].to_numpy()
    first = np.ones(len(token), bool)
    first[1:] = (token[1:] != token[:-1]) | (set_id[1:] != set_id[:-1])
    frame = frame[first]
    token = frame["token"].to_numpy()
    near = np.zeros(len(token) + 1, bool)
    near[1:-1] = token[1:] == token[:-1]
    return frame[near[1:] | near[:-1]]


def _propose(frames: Iterator[pd.DataFrame], percent: int, all_apart: bool) -> Iterator[pd.DataFrame]:
    """Pairs of each list that may be similar enough.

    At first every set proposes at most ``PARTNERS`` pairs in a list, with sets
    near its head; the lists in which it could have proposed more are handed on.
    With ``all_apart`` every possible pair of different components is proposed.
    """
    for frame in _whole_lists(frames):
        frame = frame.sort_values(["token", "pos", "size", "set_id"], ignore_index=True)
        token, size, pos = (frame[c].to_numpy() for c in ("token", "size", "pos"))
        set_id = frame["set_id"].to_numpy()
        s1, s2 = (frame[c].to_numpy().view(np.uint64) for c in ("sketch1", "sketch2"))
        part = frame["component"].to_numpy() if all_apart else set_id
        start = np.searchsorted(token, token)
        room = (size + size.astype(np.int64) * 100 // percent) * (100 - percent) // (100 + percent)
        made, more, k = np.zeros(len(token), np.int64), np.zeros(len(token), bool), 0
        active = np.flatnonzero(start < np.arange(len(token)))
        while len(active):
            head = start[active] + k
            keep = (head < active) & (pos[active] + pos[np.minimum(head, len(pos) - 1)] <= room[active])
            active, head = active[keep], head[keep]
            a, b = size[active].astype(np.int64), size[head].astype(np.int64)
            least = -(-percent * (a + b) // (100 + percent))
            apart = np.bitwise_count(s1[active] ^ s1[head]) + np.bitwise_count(s2[active] ^ s2[head])
            spare = a + b - 2 * least
            good = ((np.minimum(a - pos[active], b - pos[head]) >= least) & (apart <= spare)
                    & (pos[active] + pos[head] <= spare) & (part[active] != part[head]))
            x, y = active[good], head[good]
            if not all_apart:
                full = made[x] >= PARTNERS
                more[x[full]] = True
                x, y = x[~full], y[~full]
                made[x] += 1
                active = active[~more[active]]
            if len(x):
                pairs = pd.DataFrame({"a": np.minimum(set_id[x], set_id[y]), "b": np.maximum(set_id[x], set_id[y])})
                yield pairs if all_apart else pairs.reindex(columns=_PAIR + _ENTRY)
            k += 1
        if more.any():
            yield frame[np.isin(token, token[more])].reindex(columns=_PAIR + _ENTRY)


def _sets(frames: Iterator[pd.DataFrame], width: int, wanted) -> Iterator[pd.DataFrame]:
    """Whole sets of the texts whose slot is marked in the ``wanted`` bitmap."""
    for frame in frames:
        slot = frame["slot"].to_numpy()
        texts = frame["text"][(wanted.value[slot >> 3] >> (slot & 7)) & 1 == 1].tolist()
        sets = list(shingle_sets(texts, width))
        yield pd.DataFrame({"set_id": [_set_id(s) for s in sets], "size": [len(s) for s in sets],
                            "sketch": [_parity(s, SKETCH_BITS).tobytes() for s in sets],
                            "tokens": [s.tobytes() for s in sets]})


def _similar(frames: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        keep = []
        for x, y in zip(frame["x"], frame["y"]):
            both = np.sort(np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)]))
            common = int((both[1:] == both[:-1]).sum())
            keep.append(100 * common >= percent * (len(both) - common))
        yield frame.loc[keep, ["a", "b"]]


def _wanted_sets(set_ids: DataFrame, docs: DataFrame, carriers: DataFrame, width: int) -> DataFrame:
    """The whole sets named in ``set_ids``, made again from one text each.

    Tasks learn from a bitmap of fixed size which texts are wanted, so that no text
    is shuffled; the few sets that are made needlessly drop out in the later joins.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).alias("slot")
    marks = (carriers.join(set_ids.distinct(), "set_id", "left_semi").select(slot)
             .groupBy(F.expr("slot div 32768").alias("part"))
             .agg(F.bitmap_construct_agg(F.col("slot") % 32768).alias("bits")).collect())
    wanted = np.zeros((SLOTS // 32768, 4096), np.uint8)
    for part, bits in marks:
        wanted[part] = np.frombuffer(bits, np.uint8)
    wanted = docs.sparkSession.sparkContext.broadcast(wanted.ravel())
    return docs.select(slot, "text").mapInPandas(
        lambda f: _sets(f, width, wanted), "set_id long, size int, sketch binary, tokens binary")


def _close(frames: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        if len(frame):
            x, y = (np.frombuffer(b"".join(frame[c]), np.uint64).reshape(len(frame), -1) for c in ("x", "y"))
            both = (frame["n"] + frame["m"]).to_numpy(np.int64)
            apart = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)
            yield frame.loc[apart <= both - 2 * -(-percent * both // (100 + percent)), ["a", "b"]]


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough: first by their sketches, then whole."""
    sketches, sets = sets.select("set_id", "size", "sketch"), sets.select("set_id", "tokens")
    pairs = stored(pairs.join(sketches.toDF("a", "n", "x"), "a").join(sketches.toDF("b", "m", "y"), "b")
                   .select("a", "b", "n", "m", "x", "y")
                   .mapInPandas(lambda f: _close(f, percent), "a long, b long"), "close-pairs")
    involved = stored(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), "involved")
    sets = stored(sets.join(involved, "set_id"), "involved-sets")
    pairs = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    return pairs.select("a", "b", "x", "y").mapInPandas(lambda f: _similar(f, percent), "a long, b long")


def _of_component(rows: DataFrame, groups: DataFrame, node: str, name: str) -> DataFrame:
    """Add the component of the set in column ``node``; an unlinked set is its own."""
    groups = groups.toDF(node, name)
    return rows.join(groups, node, "left").withColumn(name, F.coalesce(name, node))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (whole number) and ``text``; other columns are
    ignored.  Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size
    of its set) and ``component_id``, the smallest doc_id that links lead to, its
    own included.  Texts that are null or have no words link with nothing; a row
    without doc_id takes no part and has a null component_id.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stored(docs.mapInPandas(
        lambda f: _describe(f, width),
        "doc_id long, n_shingles long, set_id long, block int, counts binary"), "described")
    classes = spark.sparkContext.broadcast(_frequency_classes(described))
    rows = described.where("block is null").drop("block", "counts")
    docs = docs.where("doc_id is not null")
    carriers = rows.where("doc_id is not null and n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))

    entries = docs.mapInPandas(lambda f: _entries(f, width, percent, classes), _LIST)
    proposed = stored(entries.repartition("token").sortWithinPartitions("token", "set_id").mapInPandas(
        lambda f: _propose(f, percent, False), f"a long, b long, {_LIST}"), "proposed")
    pairs = proposed.where("a is not null").select("a", "b").distinct()
    lists = proposed.where("a is null").drop("a", "b")
    sets = stored(_wanted_sets(proposed.select(F.explode(F.array("a", "b", "set_id")).alias("set_id")),
                               docs, carriers, width), "shingle-sets")

    links = stored(_links(pairs, sets, percent), "links")
    groups = connected_components(links)
    lists = _of_component(lists, groups, "set_id", "component")
    mixed = lists.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    lists = lists.join(mixed.where("low < high").select("token"), "token")
    apart = lists.repartition("token").sortWithinPartitions("token", "set_id").mapInPandas(
        lambda f: _propose(f, percent, True), "a long, b long")
    links = stored(links.union(_links(apart.distinct(), sets, percent)), "links")
    groups = connected_components(links)

    grouped = carriers.join(groups, F.col("set_id") == F.col("node"), "left").select(
        "set_id", F.coalesce("component", "set_id").alias("component"), "doc_id")
    first = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = stored(grouped.join(first, "component").select("set_id", "component_id"), "components")
    return rows.join(named, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
        .otherwise(F.col("doc_id")).alias("component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked when their three-word shingles are 90% alike or more."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), width=3, percent=90)
