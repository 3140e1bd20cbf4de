"""Warehouse tables stored as one Parquet dataset per table under a base folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a whole table.  Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return the written table: the result is computed once and
    later readers start from the files, not from the lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def keep_rejected(entries: DataFrame, reason: Column, path: str) -> None:
    """Write the entries that have a reason to be rejected, whole and with that reason."""
    entries.withColumn("reason", reason).where("reason IS NOT NULL").write.mode("overwrite").parquet(path)
