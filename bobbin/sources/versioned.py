"""Tables kept current by streaming jobs.

Plain Parquet has no MERGE, so a table that micro-batches upsert is kept as versions: batch
``n`` writes the whole new table under ``v=<n>`` and then records ``n`` in a small commit log.
Readers take the newest committed version.  A batch that is replayed after a stop rebuilds
its version from the version before it, so replays give the same table and nothing is counted
twice.  Old versions stay until an operator removes them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _versions(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("version long").json(self.path + "/_commits")
        except AnalysisException:
            return None

    def latest_version(self, below: int | None = None) -> int | None:
        log = self._versions()
        if log is None:
            return None
        if below is not None:
            log = log.where(F.col("version") < below)
        return log.agg(F.max("version")).first()[0]

    def read(self, below: int | None = None) -> DataFrame | None:
        """The newest committed version (older than ``below`` when given), or None."""
        v = self.latest_version(below)
        return None if v is None else self.spark.read.parquet(f"{self.path}/v={v}")

    def commit(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as ``version`` and record it; returns the written table."""
        target = f"{self.path}/v={version}"
        df.write.mode("overwrite").parquet(target)
        self.spark.createDataFrame([(version,)], "version long").coalesce(1).write.mode(
            "append").json(self.path + "/_commits")
        return self.spark.read.parquet(target)

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version: for tables derived from others, which a replay may write again."""
        last = self.latest_version()
        return self.commit(df, 0 if last is None else last + 1)
