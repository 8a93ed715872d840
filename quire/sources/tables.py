"""Access to the landed tables of one data folder, each read with its declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quire import schemas

DECLARED = {
    "work_records": schemas.WORK_RECORD,
    "citation_links": schemas.CITATION_LINK,
    "entry_types": schemas.ENTRY_TYPE,
    "entry_versions": schemas.ENTRY_VERSION,
    "entry_changes": schemas.ENTRY_CHANGE,
}


class TableSource:
    """Landed tables stored as ``<folder>/<name>.parquet`` (a file or a folder)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        reader = self.spark.read
        schema = DECLARED.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def work_records(self) -> DataFrame:
        return self.table("work_records")

    def citation_links(self) -> DataFrame:
        return self.table("citation_links")

    def entry_types(self) -> DataFrame:
        return self.table("entry_types")

    def entry_versions(self) -> DataFrame:
        return self.table("entry_versions")

    def entry_changes(self) -> DataFrame:
        return self.table("entry_changes")
