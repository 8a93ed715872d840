"""SimHash groups against plain fingerprints and all pairs.  The texts are made up for the tests."""

import random
import re

import numpy as np
import pandas as pd
import pytest
import xxhash

from quire.llm import simhash_groups


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def by_all_pairs(bits, distance=3):
    """The smallest id that links lead to, for a map from id to fingerprint."""
    group = {i: i for i in bits}
    for _ in bits:
        new = {i: min(group[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= distance) for i in bits}
        if new == group:
            return group
        group = new
    return group


def check(found, texts):
    bits = {i: plain_fingerprint(t) for i, t in texts if i is not None}
    group = by_all_pairs(bits)
    want = [(i, f"{plain_fingerprint(t):016x}", group.get(i)) for i, t in texts]
    assert sorted((tuple(r) for r in found.collect()), key=repr) == sorted(want, key=repr)


def test_groups_of_odd_texts(spark):
    rng = random.Random(5)
    words = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "io", "Un", "ör")]
    base = rng.choices(words, k=300)
    texts = [(i, " ".join(rng.choices(words, k=40))) for i in range(100)]
    for i in range(100, 160):  # near copies with one word changed, some of them twice
        near = base.copy()
        near[rng.randrange(300)] = rng.choice(words)
        texts += [(i, " ".join(near)), (i + 100, "\n ".join(near).upper())]
    texts += [(300, None), (301, ""), (302, " \t\x0b"), (303, "one two"), (304, "One  two"), (305, "\x00 \x1f"),
              (306, " ".join(base * 300)), (None, "one two"), (0, texts[0][1])]
    table = spark.createDataFrame([(*t, "?") for t in texts], "doc_id long, text string, fingerprint string")
    check(simhash_groups.simhash_groups(table.repartition(4)), texts)
    assert simhash_groups.simhash_groups(table.limit(0)).isEmpty()


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 5])
def test_cells_lose_no_link(distance):
    rng = np.random.default_rng(distance)
    bits = rng.integers(0, 2**63, 60, dtype=np.uint64)
    for _ in range(4):
        bits = np.concatenate([bits, bits[:60] ^ (np.uint64(1) << rng.integers(0, 64, 60, dtype=np.uint64))])
        bits[:60] = bits[-60:]
    bits = np.unique(np.append(bits, np.uint64(0)))
    cells = pd.concat(simhash_groups._cells([pd.DataFrame({"bits": bits.view(np.int64)})], distance // 2 + 1))
    cells = cells.sort_values(["group", "cell"], ignore_index=True)
    frames = [cells[s:s + 97] for s in range(0, len(cells), 97)]
    links = pd.concat(simhash_groups._cell_links(iter(frames), distance)).to_numpy().view(np.uint64)
    group = {int(x): int(x) for x in bits}
    for _ in range(len(bits)):
        for a, b in links.tolist():
            group[a] = group[b] = min(group[a], group[b])
    assert group == by_all_pairs({int(x): int(x) for x in bits}, distance)


def test_documents_of_odd_tables(spark, odd_dir):
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]
    check(simhash_groups.simhash_document_groups(spark, odd_dir), texts)
