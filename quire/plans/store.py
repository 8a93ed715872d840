"""The layered store: raw, intermediate and target schemas under one root folder.

Staging is a view over the stored raw table; every other model is a stored
table in its layer's schema.  The target entry table is partitioned by
publication year (one partition per year 2000-2030 and 'legacy'); it and the
entry-author bridge are hashed by entry_id into 32 buckets, so their join on
entry_id reads both sides without a shuffle.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quire.functions.dates import partition_label
from quire.plans import models as M
from quire.plans.segments import SegmentedTables

ENTRY_AUTHOR_BUCKETS = 32
LAYERS = ("raw", "intermediate", "target", "checks")

# Model name -> (layer, table name)
MODEL_TABLES = {
    "build_dim_author": ("intermediate", "author"),
    "build_dim_organization": ("intermediate", "organization"),
    "build_dim_entry_type": ("intermediate", "entry_type"),
    "build_fact_entry": ("intermediate", "entry"),
    "build_bridge_entry_author": ("intermediate", "entry_author"),
    "build_bridge_author_organization": ("intermediate", "author_organization"),
    "load_target_entry": ("target", "entry"),
    "load_target_entry_author": ("target", "entry_author"),
    "load_target_author_organization": ("target", "author_organization"),
    "entry_details_view": ("target", "entry_details"),
}


class Store:
    """Tables of one warehouse, one schema (database) per layer."""

    def __init__(self, spark: SparkSession, root: str, name: str = "quire"):
        self.spark = spark
        self.root = root.rstrip("/")
        # schema names are tied to the root, so two stores never share a schema
        tag = hashlib.md5(self.root.encode("utf-8")).hexdigest()[:8]
        self.name = re.sub(r"[^0-9a-zA-Z_]", "_", name) + "_" + tag
        for layer in LAYERS:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.schema(layer)} "
                      f"LOCATION '{self.path(layer)}'")

    def schema(self, layer: str) -> str:
        return f"{self.name}_{layer}"

    def path(self, layer: str, table: str | None = None) -> str:
        return os.path.join(self.root, layer, table) if table else os.path.join(self.root, layer)

    def table_name(self, layer: str, table: str) -> str:
        return f"{self.schema(layer)}.{table}"

    def write_table(self, df: DataFrame, layer: str, table: str, mode: str = "overwrite",
                    partition_by: list[str] | None = None,
                    buckets: tuple[int, str, str | None] | None = None) -> DataFrame:
        """Write ``df`` as a table of the layer and return the stored table."""
        writer = df.write.mode(mode).format("parquet").option("path", self.path(layer, table)).option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if buckets:
            n, col, sort = buckets
            writer = writer.bucketBy(n, col)
            if sort:
                writer = writer.sortBy(sort)
        writer.saveAsTable(self.table_name(layer, table))
        return self.spark.table(self.table_name(layer, table))

    def table(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.table_name(layer, table))

    def read(self, layer: str, table: str) -> DataFrame:
        """A stored table by its folder, which a new session can read without the catalog."""
        return self.spark.read.parquet(self.path(layer, table))

    # ---- landing ----------------------------------------------------------

    def write_raw(self, raw: DataFrame, truncate: bool = False) -> DataFrame:
        """Append raw rows, or replace the raw table first when ``truncate``.

        Each load numbers its rows in ``landing``.
        """
        exists = self.spark.catalog.tableExists(self.table_name("raw", "raw_work"))
        anew = truncate or not exists
        last = 0 if anew else self.table("raw", "raw_work").agg(F.max("landing")).head()[0] or 0
        return self.write_table(raw.withColumn("landing", F.lit(last + 1)), "raw", "raw_work",
                                mode="overwrite" if anew else "append")

    def write_quarantine(self, rejects: DataFrame, truncate: bool = False) -> DataFrame:
        """Append rejected works, or replace the table first when ``truncate``."""
        return self.write_table(rejects, "raw", "quarantine", mode="overwrite" if truncate else "append")

    def stage_view(self) -> DataFrame:
        """Staging as a view over the stored raw table (never stored itself).

        A work that landed more than once counts as it landed last.
        """
        raw = self.table("raw", "raw_work")
        first, last = raw.agg(F.min("landing"), F.max("landing")).head()
        if first == last:  # a single landing needs no look for later ones
            raw = raw.where("id is not null")
        else:
            latest = raw.groupBy("id").agg(F.max("landing").alias("landing"))
            raw = raw.join(latest, ["id", "landing"], "left_semi")
        stage = M.stage_works(raw)
        stage.createOrReplaceTempView(f"{self.name}_staging_stage_works")
        return stage


class StoredModels:
    """Models built from the stored raw table, each written to its layer and read
    back, so later models and the checks read stored tables."""

    def __init__(self, store: Store, existing_types: DataFrame, as_of):
        self.store = store
        self.as_of = as_of
        self.counts: dict[str, int] = {}
        s = store
        self.stage = s.stage_view()
        self.counts["stage_works"] = self.stage.count()
        self.dim_author = self._write("build_dim_author", M.dim_author(self.stage, as_of))
        self.dim_organization = self._write("build_dim_organization",
                                            M.dim_organization(self.stage, as_of))
        self.dim_entry_type = self._write("build_dim_entry_type",
                                          M.dim_entry_type(self.stage, existing_types))
        # entries of one year and bucket are stored together, or else every task that writes
        # the target table would add a file to each year and bucket
        facts = M.fact_entry(self.stage, as_of).withColumns({
            "_year": partition_label(F.col("publication_date")),
            "_bucket": F.pmod(F.hash("entry_id"), F.lit(ENTRY_AUTHOR_BUCKETS))})
        self.fact_entry = self._write(
            "build_fact_entry", facts.repartition("_year", "_bucket").distinct().drop("_year", "_bucket"))
        self.bridge_entry_author = self._write(
            "build_bridge_entry_author", M.bridge_entry_author(self.fact_entry, as_of))
        self.bridge_author_organization = self._write(
            "build_bridge_author_organization",
            M.bridge_author_organization(self.dim_author, as_of))
        self.entry_rejects = s.write_table(M.target_entry_rejects(self.fact_entry), "target",
                                           "entry_quarantine")
        self.target_entry = self._write(
            "load_target_entry", M.target_entry(self.fact_entry, self.dim_entry_type),
            partition_by=["pub_year"], buckets=(ENTRY_AUTHOR_BUCKETS, "entry_id", None))
        self.target_entry_author = self._write(
            "load_target_entry_author",
            M.target_entry_author(self.bridge_entry_author, self.target_entry, as_of),
            buckets=(ENTRY_AUTHOR_BUCKETS, "entry_id", "author_id"))
        self.target_author_organization = self._write(
            "load_target_author_organization",
            M.target_author_organization(self.bridge_author_organization))
        self.entry_details = self._write("entry_details_view", M.entry_details(
            self.target_entry, self.target_entry_author, self.dim_author,
            self.target_author_organization, self.dim_organization, self.dim_entry_type))

    def _write(self, model: str, df: DataFrame, **kw) -> DataFrame:
        layer, table = MODEL_TABLES[model]
        stored = self.store.write_table(df, layer, table, **kw)
        self.counts[model] = stored.count()
        return stored


def read_year_range(store_path: str, spark: SparkSession, from_year: int,
                    to_year: int) -> DataFrame:
    """Entries of a year-partitioned entry table published in [from_year, to_year];
    the partition filter lets the scan skip every other year folder."""
    from quire.functions.dates import partition_labels_for_years
    labels = partition_labels_for_years(from_year, to_year)
    # without a declared schema, partition names of years only would be read as numbers
    columns = spark.read.parquet(store_path).drop("pub_year").schema
    df = spark.read.schema(StructType([*columns, StructField("pub_year", StringType())])).parquet(store_path)
    y = F.year("publication_date")
    return (df.where(F.col("pub_year").isin(labels) & (y >= from_year) & (y <= to_year))
            .select("entry_id", "doi", "title", "publication_date", "pub_year"))


# ---- keyed incremental merge ------------------------------------------------

UPSERT_SCHEMA = ("doi string, source_id bigint, batch_id int, fetched_at timestamp, title string, publisher string, "
                 "type string, publication_date date, score double, is_referenced_by_count int")
UPSERT_COLUMNS = [field.split()[0] for field in UPSERT_SCHEMA.split(", ")]


def work_key(doi, source_id):
    """Merge key: the staged DOI; works without one ('unknown') are each their own key."""
    return F.when(doi == M.UNKNOWN_DOI, F.concat(F.lit("id:"), source_id.cast("string"))) \
        .otherwise(F.concat(F.lit("doi:"), doi))


def newest_per_key(rows: DataFrame, columns: list[str] = UPSERT_COLUMNS) -> DataFrame:
    """The delivery with the latest fetched_at (ties: larger source_id) per key.

    ``max_by`` combines map-side, so a key delivered many times is reduced
    before the shuffle.
    """
    order = F.struct("fetched_at", "source_id")
    return (rows.groupBy("_key").agg(F.max_by(F.struct(*columns), order).alias("r"))
            .select("_key", "r.*"))


def upsert_rows(staged_with_batch: DataFrame) -> DataFrame:
    """Staged rows with batch fields in merge form: the key is added."""
    return staged_with_batch.select(
        F.col("doi"), F.col("id").alias("source_id"), "batch_id", "fetched_at", "title",
        "publisher", "type", "publication_date", "score", "is_referenced_by_count",
        work_key(F.col("doi"), F.col("id")).alias("_key"))


def merge_batch(spark: SparkSession, table_path: str, batch: DataFrame) -> None:
    """Merge one batch (in ``upsert_rows`` form) into the stored table.

    The batch becomes a segment of its own, so nothing else is rewritten; readers
    take the newest delivery of each key.  A replayed batch, or a merge that stopped
    and is run again, leaves the table as it should be.
    """
    works = SegmentedTables(spark, table_path)
    schema = "_key string, " + UPSERT_SCHEMA
    with works.load() as segment:
        segment.write("works", newest_per_key(batch))
    works.merge(lambda segments, writer: writer.write("works", newest_per_key(works.read("works", schema, segments))))


def read_upserted(spark: SparkSession, table_path: str) -> DataFrame:
    rows = SegmentedTables(spark, table_path).read("works", "_key string, " + UPSERT_SCHEMA)
    return newest_per_key(rows).select(*UPSERT_COLUMNS)


def merge_in_batches(spark: SparkSession, table_path: str, rows: DataFrame) -> DataFrame:
    """Merge ``upsert_rows`` output into the table batch by batch, in batch_id order."""
    rows = rows.checkpoint(eager=True)
    batch_ids = sorted(r[0] for r in rows.select("batch_id").distinct().collect())
    for b in batch_ids:
        merge_batch(spark, table_path, rows.where(F.col("batch_id") == b))
    return read_upserted(spark, table_path)


def latest_by_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the latest segment for each key."""
    rest = [c for c in rows.columns if c not in (*keys, "_segment")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), "_segment").alias("r")).select(*keys, "r.*")


def replace_by_key(spark: SparkSession, table_path: str, updates: DataFrame, keys: list[str]) -> None:
    """Replace (or add) the rows of ``updates``, one a key, without rewriting the others."""
    table = SegmentedTables(spark, table_path)
    with table.load() as segment:
        segment.write("rows", updates)
    table.merge(lambda segments, writer: writer.write(
        "rows", latest_by_key(table.read("rows", updates.schema, segments), keys).select(*updates.columns)))


def read_replaced(spark: SparkSession, table_path: str, schema, keys: list[str]) -> DataFrame:
    """The table that ``replace_by_key`` keeps."""
    return latest_by_key(SegmentedTables(spark, table_path).read("rows", schema), keys)


class LoadedWarehouse:
    """The stored layers of a loaded warehouse, under the attribute names the
    checks and searches use, so they read stored tables instead of rebuilding."""

    def __init__(self, store: Store):
        self.store = store
        for model, (layer, table) in MODEL_TABLES.items():
            setattr(self, _ATTRIBUTES[model], store.table(layer, table))


_ATTRIBUTES = {
    "build_dim_author": "dim_author",
    "build_dim_organization": "dim_organization",
    "build_dim_entry_type": "dim_entry_type",
    "build_fact_entry": "fact_entry",
    "build_bridge_entry_author": "bridge_entry_author",
    "build_bridge_author_organization": "bridge_author_organization",
    "load_target_entry": "target_entry",
    "load_target_entry_author": "target_entry_author",
    "load_target_author_organization": "target_author_organization",
    "entry_details_view": "entry_details",
}


__all__ = ["Store", "StoredModels", "LoadedWarehouse", "read_year_range", "merge_batch", "merge_in_batches",
           "upsert_rows", "newest_per_key", "read_upserted", "replace_by_key", "read_replaced"]
