"""Nearest vectors by cross-polytope hashing.

A table rotates unit vectors at random (three rounds of random signs and a fast
Hadamard transform) and files each under the signed axis it is nearest to.  A
query looks under its few nearest axes in every table, and under further ones until
it has met enough vectors; all vectors found there are ranked by their exact inner
product.

An axis with many vectors or queries is cut into cells of bounded size, so common
vectors do not end in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TABLES = 12
PROBES = 12             # axes a query looks under in each table
ENOUGH = 10             # vectors a query meets in each table, for each neighbour wanted
CELL_ROWS = 1 << 15
CELL_QUERIES = 1 << 11

_CELL = ["table", "axis", "row_part", "query_part"]


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    n, half = x.shape[1], 1
    while half < n:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), n)
        half *= 2
    return x / np.sqrt(n)


def nearest_axes(x: np.ndarray, table: int, count: int | None) -> np.ndarray:
    """The ``count`` signed axes (None: all) nearest to each row after the table's rotation."""
    width = 1 << max(0, x.shape[1] - 1).bit_length()
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    signs = np.random.default_rng([table, width]).choice([-1.0, 1.0], (3, width))
    for s in signs:
        x = hadamard(x * s)
    return np.argsort(np.concatenate([-x, x], 1), axis=1, kind="stable")[:, :count]


def usable(vector: Column) -> Column:
    """Whether a vector is there, has finite components only and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _file(frames, probes: int, held: dict[int, np.ndarray] | None = None, enough: int = 0):
    """Each vector under its ``probes`` nearest axes in every table, and under further
    ones until they hold ``enough`` vectors; ``held`` has the number on every axis."""
    for frame in frames:
        if not len(frame):
            continue
        x = np.array(frame["vector"].tolist(), np.float32)
        unit = x / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
        for table in range(TABLES):
            axes = nearest_axes(unit, table, probes if held is None else None)
            use = np.ones(axes.shape, bool)
            if held is not None:
                there = held[table][axes]
                use = (np.arange(axes.shape[1]) < probes) | (np.cumsum(there, axis=1) - there < enough)
                use &= there > 0
            row = np.nonzero(use)[0]
            data = [v.tobytes() for v in x]
            yield pd.DataFrame({"vec_id": frame["vec_id"].to_numpy()[row], "table": table,
                                "axis": axes[use], "vector": [data[i] for i in row]})


def _rank(rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best ``k`` rows of a cell for each of its queries."""
    out = []
    if len(rows) and len(queries):
        x, q = (np.frombuffer(b"".join(f["vector"]), np.float32).reshape(len(f), -1).astype(float) for f in (rows, queries))
        ids = rows["vec_id"].to_numpy()
        near = q @ x.T
        for i, own in enumerate(queries["vec_id"]):
            near[i, ids == own] = -np.inf
            least = np.partition(near[i], -k)[-k] if len(ids) > k else -np.inf
            at = np.flatnonzero((near[i] >= least - 1e-9 * max(1, abs(least))) & (near[i] > -np.inf)) \
                if least > -np.inf else np.flatnonzero(near[i] > -np.inf)
            score = (q[i] * x[at]).sum(axis=1)
            best = np.lexsort((ids[at], -score))[:k]
            out.append(pd.DataFrame({"query_id": own, "vec_id": ids[at][best], "score": score[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, probes: int = PROBES) -> DataFrame:
    """The ``k`` rows of ``vectors`` found nearest to each row of ``queries``.

    Both have ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, the inner product in double precision; ties go to the
    smaller vec_id, and a query never finds its own vec_id.  Unusable vectors (null,
    zero, or with null or non-finite components), vectors of another length than most
    have, and rows without vec_id take no part.
    """
    def clean(df: DataFrame) -> DataFrame:
        return df.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
            F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("vector"))

    common = clean(vectors).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").head()
    length = common.n if common else 0
    schema = "vec_id long, table int, axis int, vector binary"
    place = ["table", "axis"]
    filed = clean(vectors).where(F.size("vector") == length).mapInPandas(lambda f: _file(f, 1), schema)
    held = {table: np.zeros(2 << max(0, length - 1).bit_length(), np.int64) for table in range(TABLES)}
    counts = filed.groupBy(place).agg(F.count("*").alias("n")).collect()  # at most two rows per table and dimension
    for r in counts:
        held[r.table][r.axis] = r.n
    row_parts = vectors.sparkSession.createDataFrame(
        [(r.table, r.axis, -(-r.n // CELL_ROWS)) for r in counts], "table int, axis int, row_parts int")
    asked = clean(queries).where(F.size("vector") == length).mapInPandas(
        lambda f: _file(f, probes, held, ENOUGH * k + 1), schema)  # one more, as a query may meet itself
    parts = row_parts.join(
        asked.groupBy(place).agg(F.ceil(F.count("*") / CELL_QUERIES).cast("int").alias("query_parts")), place)

    def cells(df: DataFrame, own: str, other: str) -> DataFrame:
        return (df.join(F.broadcast(parts), place)  # at most two rows per table and dimension
                .withColumn(f"{own}_part", F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_parts")).cast("int"))
                .withColumn(f"{other}_part", F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1)))
                .select(*_CELL, "vec_id", "vector"))

    found = (cells(filed, "row", "query").groupBy(_CELL).cogroup(cells(asked, "query", "row").groupBy(_CELL))
             .applyInPandas(lambda r, q: _rank(r, q, k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, searched among all."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
