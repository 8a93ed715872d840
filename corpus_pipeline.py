"""Turns raw documents into training tokens, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps with
the columns of the ``documents`` table; the last returns the index of the tokens.
``run`` writes what a stage returns to shared storage and reads it for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.curriculum import mix_sources
from quire.llm.decontaminate import find_contamination
from quire.llm.jaccard_join import near_duplicates
from quire.llm.quality import THRESHOLD, learn_quality, quality_score
from quire.llm.stored import stored
from quire.llm.token_shards import tokenize_documents

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality model, learned from all labels, rejects."""
    model = learn_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(quality_score(model, F.col("text")) >= THRESHOLD).select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that are 80% alike in five-word shingles, keep the one with the smallest id.

    Rows equal in id and text count as one document; rows without id stay.
    """
    groups = near_duplicates(docs, width=5, percent=80)
    copies = groups.where("component_id <> doc_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(COLUMNS)
    return kept.dropDuplicates(["doc_id", "text"])


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_contamination(docs, benchmark, keep=COLUMNS).where("not contaminated").select(
        *[F.col(c) for c in COLUMNS])


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row per reading of a document, in the order of training.

    A last reading that would stop before half of a document is left out; any other is whole.
    """
    mixed = mix_sources(docs.select(COLUMNS), ordered=False)
    whole = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1).cast("int")
    turns = F.when(F.col("size") > 0, F.slice("turns", F.lit(1), whole)).otherwise(F.array(F.lit(1.0)))
    return mixed.select("row", F.explode(turns).alias("turn")).orderBy("turn", "row.doc_id").select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents as compressed token shards, in the order in which they are stored, and return their index.

    ``docs`` must be read from files; the stage before has written them in the order of training.
    """
    return tokenize_documents(docs, order=[F.col("_metadata.file_name"), F.col("_metadata.row_index")])


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_to_target_weights),
    ("token output", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
