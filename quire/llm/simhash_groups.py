"""Near-duplicate texts by SimHash, joined on the bit counts of short segments.

A fingerprint is cut into two-bit segments and mapped to their bit counts.  Counts can
differ by no more than the bits do, so the Manhattan distance of two count vectors is
never above the number of differing bits.  The vectors lie on a grid.  It is cut into as
many groups of segments as it takes for one group of close fingerprints to be at
distance 0 or 1: they then lie in the same or in neighbouring cells of that group.
Fingerprints that meet in a cell are compared bit by bit.

Equal fingerprints are joined first, and a cell returns one link for each fingerprint
that belongs to others, not all pairs, so large groups of copies stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.components import connected_components
from quire.llm.stored import stored
from quire.llm.words import LOWER

SEED = 42               # of the hash of a shingle
_SEGMENTS = 32
_LOW = np.uint64(0x5555555555555555)  # the lower bit of every segment


def fingerprint(text: str | None, width: int = 3) -> int:
    """The bits set in over half the hashes of the text's ``width``-word shingles; 0 without words.

    Words are separated by ASCII white space, letters A-Z count as lower case.  Repeated
    shingles count each time; a text with fewer words is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    data = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()][:max(1, len(words) - width + 1)]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(data[s:e], SEED) for s, e in zip(starts, ends[min(width, len(words)) - 1:].tolist())])
    total = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(np.frombuffer(hashes[part:part + (1 << 16)], np.uint8)).reshape(-1, 64)
        total += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > len(starts)).tobytes())


def _fingerprints(frames: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        bits = np.array([fingerprint(t, width) for t in frame["text"]], np.uint64)
        yield pd.DataFrame({"doc_id": frame["doc_id"], "bits": bits.view(np.int64)})


def _cells(frames: Iterator[pd.DataFrame], groups: int) -> Iterator[pd.DataFrame]:
    """File each fingerprint under its own cell of every group of segments.

    Of two neighbouring cells one has an even sum of counts.  Its fingerprints are filed
    under the neighbours too, where they meet those of the other.
    """
    for frame in frames:
        bits = frame["bits"].to_numpy().view(np.uint64)
        counts = bits - ((bits >> np.uint64(1)) & _LOW)
        for group, segments in enumerate(np.array_split(np.arange(_SEGMENTS, dtype=np.uint64), groups)):
            ones = np.uint64(1) << segments * np.uint64(2)
            own = counts & (ones * np.uint64(3)).sum(dtype=np.uint64)
            cells, members = [own], [bits]
            even = np.bitwise_count(own & _LOW) % 2 == 0  # a count of two is even like none
            for s, one in zip(segments * np.uint64(2), ones):
                count = (own >> s) & np.uint64(3)
                for use, cell in ((even & (count < 2), own + one), (even & (count > 0), own - one)):
                    cells.append(cell[use])
                    members.append(bits[use])
            yield pd.DataFrame({"group": group, "cell": np.concatenate(cells).view(np.int64),
                                "bits": np.concatenate(members).view(np.int64)})


def _forest(bits: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that hold together the fingerprints within ``distance`` of each other, one less than each group has."""
    links, left = [], bits
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.bitwise_count(left ^ one) <= distance
            found, left = left[near], left[~near]
            links += [(one, x) for x in found]
            reached += list(found)
    return links


def _cell_links(frames: Iterator[pd.DataFrame], distance: int) -> Iterator[pd.DataFrame]:
    """The links of each cell; rows come sorted by group and cell."""
    held: list[pd.DataFrame] = []

    def links(frame: pd.DataFrame) -> pd.DataFrame:
        bits = frame["bits"].to_numpy().view(np.uint64)
        edge = np.flatnonzero(np.any(frame[["group", "cell"]].to_numpy()[1:] != frame[["group", "cell"]].to_numpy()[:-1], axis=1)) + 1
        starts = np.concatenate([[0], edge])
        ends = np.append(edge, len(bits))
        pairs = ends - starts == 2
        x, y = bits[starts[pairs]], bits[starts[pairs] + 1]
        near = np.bitwise_count(x ^ y) <= distance
        found = [np.stack([x[near], y[near]], 1)]
        for s, e in zip(starts[ends - starts > 2], ends[ends - starts > 2]):
            found.append(np.array(_forest(bits[s:e], distance), np.uint64).reshape(-1, 2))
        return pd.DataFrame(np.concatenate(found).view(np.int64), columns=["a", "b"])

    for frame in frames:
        if not len(frame):
            continue
        last = (frame["group"] == frame["group"].iat[-1]) & (frame["cell"] == frame["cell"].iat[-1])
        if held and not (last.iat[0] and held[-1]["cell"].iat[-1] == frame["cell"].iat[0]
                         and held[-1]["group"].iat[-1] == frame["group"].iat[0]):
            yield links(pd.concat([*held, frame[~last]]))
            held = []
        elif not held and not last.all():
            yield links(frame[~last])
        held.append(frame[last])
    if held:
        yield links(pd.concat(held))


def simhash_groups(docs: DataFrame, width: int = 3, distance: int = 3) -> DataFrame:
    """Group texts whose 64-bit fingerprints differ in at most ``distance`` bits.

    ``docs`` needs ``doc_id`` (whole number) and ``text``; other columns are ignored.
    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest doc_id that links lead to, its own
    included.  Texts that are null or have no words share fingerprint zero, which links
    like any other.  A row without doc_id takes no part and has a null component_id.
    """
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        lambda f: _fingerprints(f, width), "doc_id long, bits long"), "fingerprints")
    first = stored(rows.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("doc_id")), "first-of-each")
    cells = first.select("bits").mapInPandas(
        lambda f: _cells(f, (distance + 2) // 2), "group int, cell long, bits long")
    links = cells.repartition("group", "cell").sortWithinPartitions("group", "cell").mapInPandas(
        lambda f: _cell_links(f, distance), "a long, b long")
    linked = first.join(connected_components(links), F.col("bits") == F.col("node"), "left").select(
        "bits", "doc_id", F.coalesce("component", "bits").alias("component"))
    smallest = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = linked.join(smallest, "component").select("bits", "component_id")
    return rows.join(named, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def simhash_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose fingerprints of three-word shingles differ in at most three bits."""
    return simhash_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
