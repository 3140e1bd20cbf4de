"""Tables of totals by key that take in changes batch by batch.

Keys are spread over a fixed number of buckets.  A batch writes new files only for the buckets that hold its keys and then
records them in a small log; readers take the newest recorded files of each bucket.  A batch that is posted again after a
stop starts from the totals before it, so it counts once.  Earlier files stay until an operator removes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_BUCKET = "bucket"


class KeyedTotals:
    """One row per key.

    ``schema`` lists the columns; ``folds`` names those that are totals and how rows of one key make one (a sum, a minimum,
    the latest by another column).  The result must not depend on the order of the rows.  The other columns are the key.
    ``view`` turns the stored totals into what readers see.  ``buckets`` must stay the same once the table exists; choose it so that
    one task can write a bucket, some hundred MB.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, folds: dict[str, Column], *,
                 view: Callable[[DataFrame], DataFrame] = lambda totals: totals, buckets: int = 64):
        self.spark, self.path, self.folds, self.view, self.buckets = spark, path.rstrip("/"), folds, view, buckets
        self.schema = StructType.fromDDL(schema)
        self.key = [c for c in self.schema.names if c not in folds]

    def _newest(self, below: int | None) -> dict[int, int]:
        """The newest recorded version of each bucket."""
        try:
            log = self.spark.read.schema(f"version long, {_BUCKET} int").json(self.path + "/_commits")
        except AnalysisException:
            return {}
        if below is not None:
            log = log.where(F.col("version") < below)
        return {r[0]: r[1] for r in log.groupBy(_BUCKET).agg(F.max("version")).collect()}

    def totals(self, below: int | None = None, within: set[int] | None = None) -> DataFrame:
        """The stored totals: all, or as they were before version ``below``, or only those ``within`` some buckets."""
        folders = [f"{self.path}/v={v}/{_BUCKET}={b}" for b, v in sorted(self._newest(below).items()) if within is None or b in within]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        return self.view(self.totals())

    def _folded(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.key).agg(*(how.alias(c) for c, how in self.folds.items())).select(
            *(F.col(f.name).cast(f.dataType) for f in self.schema))

    def post(self, changes: DataFrame, version: int) -> None:
        """Take in ``changes`` as batch ``version``; they have the table's columns, any number of rows to a key."""
        bucket = F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")
        changes = self._folded(changes).persist()
        touched = {r[0] for r in changes.select(bucket).distinct().collect()}
        if touched:
            merged = self._folded(self.totals(version, touched).unionByName(changes)).withColumn(_BUCKET, bucket)
            merged.repartition(_BUCKET).write.mode("overwrite").partitionBy(_BUCKET).parquet(f"{self.path}/v={version}")
            self.spark.createDataFrame([(version, b) for b in touched], f"version long, {_BUCKET} int").coalesce(1).write.mode(
                "append").json(self.path + "/_commits")
        changes.unpersist()
