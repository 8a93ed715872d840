"""Streaming jobs over landed files.

* ``load_works_stream``: landed work files -> raw rows (rejects to quarantine)
  -> staging -> keyed newest-wins merge into the current-works table.
* ``dedup_works_stream``: first arrival per work key, rows dropped whose fetched_at is
  too far behind that of earlier micro-batches.
* ``citation_pairs_stream``: per (cited, citing) pair, rows and fetch-time
  range kept in the state store; per-DOI counts are read from the pair table.

Every sink is idempotent per micro-batch (replacing rows by key, or writing a
folder named after the micro-batch id), so a batch replayed after a failure
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quire import schemas
from quire.plans import ingest, models
from quire.plans import store as S


def _landed(spark: SparkSession, landing_dir: str, schema: StructType,
            files_per_trigger: int) -> DataFrame:
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing_dir))


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


# ---- works: raw, staging and the keyed merge ---------------------------------------

def load_works_stream(spark: SparkSession, landing_dir: str, citation_links: DataFrame,
                      table_path: str, quarantine_path: str, checkpoint: str,
                      files_per_trigger: int = 1) -> DataFrame:
    """Process every landed work file, then stop; returns the current-works table."""
    works = _landed(spark, landing_dir, schemas.WORK_RECORD, files_per_trigger)
    citing = ingest.citing_dois(citation_links)

    # the batch is not cached: each table reads only the columns it needs
    def each(batch: DataFrame, batch_id: int) -> None:
        rejects = ingest.quarantine(batch)
        rejects.write.mode("overwrite").parquet(f"{quarantine_path}/micro_batch={batch_id}")
        raw = ingest.load_raw_works(batch, citing=citing)
        staged = models.stage_works(raw).join(
            batch.select(F.col("record_id").alias("id"), "batch_id", "fetched_at"), "id")
        S.merge_batch(spark, table_path, S.upsert_rows(staged))

    _run(works.writeStream.foreachBatch(each), checkpoint)
    return S.read_upserted(spark, table_path)


# ---- works: first arrival per key, late rows dropped -------------------------------

KEPT_SCHEMA = "record_id bigint, doi_key string, batch_id int, fetched_at timestamp"
KEPT_COLUMNS = [field.split()[0] for field in KEPT_SCHEMA.split(", ")]


def first_arrivals(rows: DataFrame) -> DataFrame:
    """Per work key the first row by landing order; rows without a key are all kept."""
    order = F.struct(*[x for c in ("batch_id", "fetched_at", "record_id") for x in (F.isnull(c), F.col(c))])
    first = (rows.where("doi_key is not null").groupBy("doi_key")
             .agg(F.min_by(F.struct(*KEPT_COLUMNS), order).alias("r")).select("r.*"))
    return first.unionByName(rows.where("doi_key is null").select(*KEPT_COLUMNS))


def dedup_works_stream(spark: SparkSession, landing_dir: str, out_path: str, checkpoint: str,
                       delay: str = "14 days", files_per_trigger: int = 1) -> DataFrame:
    """First arrival per work key over the landing stream; rows more than
    ``delay`` older than the latest fetched_at of earlier micro-batches are late.

    Under ``out_path`` each micro-batch adds the rows it keeps (``kept``), whose keys are
    those seen so far, and its latest fetched_at (``latest``).
    """
    works = _landed(spark, landing_dir, schemas.WORK_RECORD, files_per_trigger)
    keyed = works.select("record_id", F.trim(F.lower("doi")).alias("doi_key"), "batch_id", "fetched_at")

    def stored(table: str, schema: str, before: int | None = None) -> DataFrame:
        if before == 0:
            return spark.createDataFrame([], schema)
        rows = spark.read.schema(f"{schema}, micro_batch bigint").parquet(f"{out_path}/{table}")
        return (rows if before is None else rows.where(F.col("micro_batch") < before)).drop("micro_batch")

    def each(batch: DataFrame, batch_id: int) -> None:
        limit = stored("latest", "fetched_at timestamp", batch_id).agg(
            (F.max("fetched_at") - F.expr(f"INTERVAL {delay}")).alias("limit"))
        on_time = batch.crossJoin(F.broadcast(limit)).where("limit is null or fetched_at >= limit")
        new = first_arrivals(on_time).join(stored("kept", KEPT_SCHEMA, batch_id).select("doi_key"), "doi_key", "left_anti")
        new.select(*KEPT_COLUMNS).write.mode("overwrite").parquet(f"{out_path}/kept/micro_batch={batch_id}")
        batch.agg(F.max("fetched_at").alias("fetched_at")).write.mode("overwrite").parquet(
            f"{out_path}/latest/micro_batch={batch_id}")

    _run(keyed.writeStream.foreachBatch(each), checkpoint)
    return stored("kept", KEPT_SCHEMA)


# ---- citation index: per-DOI counts --------------------------------------------------

PAIR_SCHEMA = "cited string, citing string, n_rows bigint, first_fetched timestamp, last_fetched timestamp"
PAIR_COLUMNS = [field.split()[0] for field in PAIR_SCHEMA.split(", ")]


def citation_pairs_stream(spark: SparkSession, landing_dir: str, pairs_path: str,
                          checkpoint: str, files_per_trigger: int = 1) -> DataFrame:
    """Streaming aggregation per (cited, citing) pair in update mode; each
    micro-batch replaces the changed pairs' totals in the pair table."""
    links = _landed(spark, landing_dir, schemas.CITATION_LINK, files_per_trigger)
    pairs = (links.select(F.lower("cited").alias("cited"), F.lower("citing").alias("citing"),
                          "fetched_at")
             .groupBy("cited", "citing")
             .agg(F.count(F.lit(1)).alias("n_rows"), F.min("fetched_at").alias("first_fetched"),
                  F.max("fetched_at").alias("last_fetched")))

    def each(batch: DataFrame, batch_id: int) -> None:
        S.replace_by_key(spark, pairs_path, batch.select(*PAIR_COLUMNS), ["cited", "citing"])

    _run(pairs.writeStream.outputMode("update").foreachBatch(each), checkpoint)
    return citation_counts(S.read_replaced(spark, pairs_path, PAIR_SCHEMA, ["cited", "citing"]))


def citation_counts(pairs: DataFrame) -> DataFrame:
    """Per cited DOI: distinct citing DOIs, input rows and fetch-time range.
    Partial aggregation keeps a heavily cited DOI cheap."""
    return pairs.groupBy("cited").agg(
        F.count(F.lit(1)).alias("n_citing"), F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.min("first_fetched").alias("first_fetched"),
        F.max("last_fetched").alias("last_fetched"))
