"""Intermediate tables on shared storage, which cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.session import scratch_path

# setting: (Spark's default, rows or bytes handed on at once here)
BATCHES = {
    "spark.sql.execution.arrow.maxBytesPerBatch": ("67108864b", str(4 << 20)),
    "spark.sql.parquet.columnarReaderBatchSize": ("4096", "512"),
}


def bound_batches(spark: SparkSession) -> None:
    """Read rows and hand them to Python in small batches, so that long texts do not fill a task.

    Limits that the session has set itself stay.
    """
    for setting, (default, ours) in BATCHES.items():
        if spark.conf.get(setting) == default:
            spark.conf.set(setting, ours)


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and return it as read back."""
    spark = df.sparkSession
    bound_batches(spark)
    path = scratch_path(spark, name)
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
