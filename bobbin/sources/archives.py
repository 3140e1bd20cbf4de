"""Tables whose files were written over years, in older and newer layouts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType


def read_archive(spark: SparkSession, path: str, defaults: Mapping[str, str]) -> DataFrame:
    """All Parquet files under ``path`` as one table with every column that any of them has.

    A text column of ``defaults`` holds its default in rows of files without that column, and stays null where a file
    stores null.  Other absent columns are null.
    """
    found = spark.read.option("mergeSchema", True).parquet(path).schema
    schema = StructType([
        StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": "'" + defaults[f.name].replace("'", "''") + "'"})
        if f.name in defaults else f for f in found])
    return spark.read.schema(schema).parquet(path)
