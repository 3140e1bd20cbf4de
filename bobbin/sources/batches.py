"""Tables that grow by whole batches of rows.

Every batch has a folder of its own, so an append writes new files only, and posting a batch again after a stop replaces
that batch instead of adding it twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# The folders' column; names carry a letter, so that none is read as a number or a date.
BATCH = "batch"


@dataclass(frozen=True)
class GrowingTable:
    spark: SparkSession
    path: str

    def start(self, stored: DataFrame) -> GrowingTable:
        """Begin the table with rows stored elsewhere; a table that exists stays as it is."""
        stored.withColumn(BATCH, F.lit("stored")).write.mode("ignore").partitionBy(BATCH).parquet(self.path)
        return self

    def read(self, without: str | None = None, schema: StructType | None = None) -> DataFrame:
        """All rows, or those of all batches but one.  Columns that only some batches have are null in the others.

        A table that may still be empty needs its ``schema``.
        """
        reader = self.spark.read.option("mergeSchema", True)
        rows = (reader if schema is None else reader.schema(StructType([*schema, StructField(BATCH, StringType())]))).parquet(self.path)
        return (rows if without is None else rows.where(F.col(BATCH) != f"of {without}")).drop(BATCH)

    def append(self, rows: DataFrame, batch: str) -> None:
        """Write ``rows`` as ``batch`` in place of what that batch held; other files are not touched."""
        (rows.withColumn(BATCH, F.lit(f"of {batch}")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(self.path))
