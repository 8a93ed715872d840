"""Landing responses of the metadata API: one JSON document a line, each with a list of works."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNREADABLE = "_unreadable"

# a work as the API names its fields
_ITEM = """record_id: bigint, DOI: string, title: array<string>, publisher: string, type: string, score: double,
issued: struct<`date-parts`: array<array<int>>>, `container-title`: array<string>, page: string, volume: string,
issue: string, language: string, ISBN: array<string>, `reference-count`: int, `is-referenced-by-count`: int,
abstract: string, author: array<struct<given: string, family: string, ORCID: string, sequence: string,
affiliation: array<struct<name: string>>>>, reference: array<struct<key: string, DOI: string, unstructured: string>>"""
RESPONSE = f"status string, message struct<items: array<struct<{_ITEM}>>>, {UNREADABLE} string"


def _work(item: Column) -> list[Column]:
    """The columns of a landed work document."""
    author = lambda a: F.struct(a["given"].alias("given"), a["family"].alias("family"), a["ORCID"].alias("orcid"),
                                a["sequence"].alias("sequence"), a["affiliation"].alias("affiliation"))
    reference = lambda r: F.struct(r["key"].alias("key"), r["DOI"].alias("doi"), r["unstructured"].alias("unstructured"))
    issued = F.when(item["issued"].isNotNull(), F.struct(item["issued"]["date-parts"].alias("date_parts")))
    return [
        item["record_id"].alias("record_id"), item["DOI"].alias("doi"), item["title"].alias("title"),
        item["publisher"].alias("publisher"), item["type"].alias("work_type"), item["score"].alias("score"),
        issued.alias("issued"), item["container-title"].alias("container_title"), item["page"].alias("page"),
        item["volume"].alias("volume"), item["issue"].alias("issue"), item["language"].alias("language"),
        item["ISBN"].alias("isbn"), item["reference-count"].alias("reference_count"),
        item["is-referenced-by-count"].alias("is_referenced_by_count"), item["abstract"].alias("abstract"),
        F.transform(item["author"], author).alias("authors"), F.transform(item["reference"], reference).alias("references")]


def read_responses(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(works, unreadable responses) of the response files under ``path``.

    Every work of a readable response is a row; a missing field is null.  A line that is
    no whole JSON document, or whose fields have other types than declared, gives no works
    at all: it is kept as ``response`` with the name of its ``file``.  Blank lines are skipped.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select("value", F.col("_metadata.file_path").alias("file"))
    parsed = lines.where(F.trim("value") != "").withColumn(
        "r", F.from_json("value", RESPONSE, {"columnNameOfCorruptRecord": UNREADABLE}))
    bad = F.col("r").isNull() | F.col(f"r.{UNREADABLE}").isNotNull()
    works = parsed.where(~bad).select(F.explode("r.message.items").alias("item")).select(*_work(F.col("item")))
    return works, parsed.where(bad).select("file", F.col("value").alias("response"))


def land_responses(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Load all readable responses into ``target``/works and set the others aside in
    ``target``/quarantine; returns the stored works."""
    works, unreadable = read_responses(spark, path)
    unreadable.write.mode("append").parquet(f"{target}/quarantine")
    works.write.mode("append").parquet(f"{target}/works")
    return spark.read.schema(works.schema).parquet(f"{target}/works")
