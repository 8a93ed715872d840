"""Stored tables that grow by whole segments.

A load writes its rows into a folder of their own and marks the folder when everything
is written.  Readers see marked segments only, so a load that stops at any point leaves
the tables as they were, and nothing that is stored already is written again.  When
enough segments of one level have gathered, they are merged into one of the next level;
it takes their place when it is marked.  A row is thus rewritten as many times as there
are levels, which grows with the logarithm of the number of loads.

One writer at a time.  Merged segments stay on storage, for readers that still use them;
``replaced`` names them for later removal.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

MARKER = "_COMPLETE"
FANOUT = 8  # segments of one level that are merged into one of the next


@dataclass(frozen=True, order=True)
class Segment:
    """Loads ``first`` to ``last``, written together."""
    first: int
    last: int
    level: int
    path: str

    def within(self, other: Segment) -> bool:
        return other.level > self.level and other.first <= self.first and self.last <= other.last


class SegmentWriter:
    """Writes the tables of one segment."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write one table and return it as stored."""
        df.write.parquet(f"{self.path}/{table}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{table}")

    def write_together(self, tables: dict[str, DataFrame]) -> None:
        """Write several tables at once, so that small ones do not leave executors idle."""
        with ThreadPoolExecutor(len(tables)) as pool:
            for done in [pool.submit(inheritable_thread_target(self.spark)(self.write), name, df) for name, df in tables.items()]:
                done.result()


class SegmentedTables:
    """Tables under one folder, made of segments that appear as a whole."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _file(self, path: str):
        jvm = self.spark.sparkContext._jvm
        file = jvm.org.apache.hadoop.fs.Path(path)
        return file, file.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _marked(self) -> list[Segment]:
        pattern, fs = self._file(f"{self.path}/*/{MARKER}")
        folders = [str(s.getPath().getParent().getName()) for s in fs.globStatus(pattern) or []]
        return sorted(Segment(*map(int, f.split("-")[:3]), f"{self.path}/{f}") for f in folders)

    def segments(self) -> list[Segment]:
        """The segments that make up the tables, in order of loading."""
        found = self._marked()
        return [s for s in found if not any(s.within(o) for o in found)]

    def replaced(self) -> list[str]:
        """Folders of merged segments, which no new reader needs."""
        found = self._marked()
        return [s.path for s in found if any(s.within(o) for o in found)]

    @contextmanager
    def _segment(self, first: int, last: int, level: int) -> Iterator[SegmentWriter]:
        path = f"{self.path}/{first:08d}-{last:08d}-{level}-{uuid.uuid4().hex[:8]}"
        yield SegmentWriter(self.spark, path)
        marker, fs = self._file(f"{path}/{MARKER}")
        fs.create(marker, False).close()

    def load(self):
        """A new segment at the end; it counts once the ``with`` block has ended without error."""
        number = max([s.last for s in self._marked()], default=0) + 1
        return self._segment(number, number, 0)

    def read(self, table: str, schema, segments: list[Segment] | None = None) -> DataFrame:
        """Rows of all segments, with the number of their segment's first load in ``_segment``."""
        parts = [self.spark.read.schema(schema).parquet(f"{s.path}/{table}").withColumn("_segment", F.lit(s.first))
                 for s in (self.segments() if segments is None else segments)]
        if not parts:
            return self.spark.createDataFrame([], schema).withColumn("_segment", F.lit(0))
        return reduce(DataFrame.unionAll, parts)

    def merge(self, rewrite) -> None:
        """Merge the latest segments while there are ``FANOUT`` of one level.

        ``rewrite(segments, writer)`` writes all tables anew from these segments.
        """
        while True:
            last = self.segments()[-FANOUT:]
            if len(last) < FANOUT or len({s.level for s in last}) > 1:
                return
            with self._segment(last[0].first, last[-1].last, last[0].level + 1) as writer:
                rewrite(last, writer)
