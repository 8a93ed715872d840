"""Hard negatives against plain scoring of all pairs.  The vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<int>, score string"


def by_all_pairs(rows, anchors, positives=5, negatives=10):
    """``rows`` maps an id to its label and vector."""
    out = []
    for a in anchors:
        score = {i: int(np.dot(np.array(v, object), np.array(rows[a][1], object))) for i, (_, v) in rows.items() if i != a}
        first = sorted(score, key=lambda i: (-score[i], i))
        same = [i for i in first if rows[i][0] == rows[a][0]][:positives]
        for p in same:
            fit = [i for i in first if rows[i][0] != rows[a][0] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out += [(a, p, r + 1, n, score[p], score[n]) for r, n in enumerate(fit[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("width", [1, 6, 64])
def test_equals_all_pairs(spark, width):
    rng = np.random.default_rng(width)
    x = rng.integers(-20, 20, (400, width))
    x[100:160] = x[7]  # a third of a label shares one vector
    x[5] = 0
    rows = {i: (int(i % 3), v.tolist()) for i, v in enumerate(x)}
    odd = [(500, None, [1] * width, "?"), (501, 1, None, "?"), (502, 1, [None] * width, "?"), (None, 1, [1] * width, "?"),
           (503, 1, [1] * (width + 1), "?"), (0, 0, rows[0][1], "?"), (504, 1, [], "?")]
    table = spark.createDataFrame([(i, *r, "?") for i, r in rows.items()] + odd, SCHEMA).repartition(3)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 20 == 0)
    assert sorted(tuple(r) for r in found.collect()) == by_all_pairs(rows, range(0, 400, 20))


def test_no_rows_and_single_rows(spark):
    none = hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True))
    assert none.isEmpty()
    alone = spark.createDataFrame([(1, 1, [3], "?"), (2, 2, [3], "?")], SCHEMA)
    assert hard_negatives.hard_negatives(alone, F.lit(True)).isEmpty()


def test_embeddings_of_odd_tables(spark, odd_dir):
    rows = {}
    for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect():
        if r.label is not None and r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding):
            label = (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label
            rows[r.vec_id] = label, [int(np.floor(256 * x)) for x in r.embedding]
    found = hard_negatives.embedding_hard_negatives(spark, odd_dir)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(tuple(r) for r in found.collect()) == by_all_pairs(rows, [i for i in rows if i % 100 == 0])
