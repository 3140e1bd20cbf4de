"""CSV feeds in and CSV exports out.

Feeds are spreadsheets saved as CSV: quoted cells may hold commas, doubled quotes and line
breaks, so they are read with ``multiLine`` (one task per file, which keeps file order) and
every cell stays text; numbers are parsed later by the jobs that need them.  Large feeds
should arrive as many files, which are read in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bobbin.operators.catalog import FEED_COLUMNS

# Other headings under which a feed column is accepted; the edit export writes these.
OTHER_HEADINGS = {"sku_code": ["sku"], "categories": ["category"], "product_description": ["description"]}


def _letters(name: Column) -> Column:
    """A heading without case, spacing and signs."""
    return F.regexp_replace(F.lower(name), "[^a-z0-9]", "")


def _most_columns(spark: SparkSession, paths: str | list[str]) -> int:
    """At least as many columns as the widest sheet's first row has."""
    # A row that does not fit the one column is kept as its text, where every comma may part two cells.
    rows = (spark.read.schema("cell string, record string").option("columnNameOfCorruptRecord", "record")
            .option("header", False).option("multiLine", True).option("escape", '"').csv(paths))
    commas = rows.select(F.col("_metadata.file_path").alias("feed_file"), F.monotonically_increasing_id().alias("at"),
                         F.length(F.regexp_replace(F.coalesce("record", "cell", F.lit("")), "[^,]", "")).alias("commas"))
    first = commas.groupBy("feed_file").agg(F.min_by("commas", "at").alias("commas"))
    return (first.agg(F.max("commas")).first()[0] or 0) + 1


def read_catalog_feed(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read uploaded feed CSVs into the feed table shape: feed_file, row_no, 29 text columns.

    Each sheet's own first row says which feed column a cell belongs to, whatever the order, case or spacing
    of its headings; the first of equal headings counts.  ``feed_file`` is the sheet's path and ``row_no`` the
    spreadsheet row (the headings are row 1).  Missing feed columns are null.
    """
    cells = [f"c{i}" for i in range(_most_columns(spark, paths))]
    raw = (spark.read.schema(", ".join(f"{c} string" for c in cells)).option("header", False)
           .option("multiLine", True).option("escape", '"').csv(paths))
    rows = raw.select(F.col("_metadata.file_path").alias("feed_file"), F.monotonically_increasing_id().alias("at"),
                      F.array(*cells).alias("cells"))
    order = Window.partitionBy("feed_file").orderBy("at")
    rows = rows.withColumn("row_no", F.row_number().over(order).cast("bigint"))
    headings = rows.where("row_no = 1").select("feed_file", F.transform("cells", _letters).alias("headings"))
    place = lambda c: F.coalesce(*(F.nullif(F.array_position("headings", x.replace("_", "")), F.lit(0))
                                   for x in [c, *OTHER_HEADINGS.get(c, [])]))
    return rows.where("row_no > 1").join(headings, "feed_file").select(
        "feed_file", "row_no", *(F.get("cells", (place(c) - 1).cast("int")).alias(c) for c in FEED_COLUMNS))


def write_csv_export(df: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """UTF-8 CSV with a header and no index; null and empty text both read back blank.

    Cells are written as given: no trimming, quotes escaped by doubling.  ``by`` names columns that get a folder for
    each value instead of a column.
    """
    (df.write.mode("overwrite").partitionBy(*by)
     .option("header", True).option("encoding", "UTF-8")
     .option("escape", '"').option("quoteAll", False)
     .option("emptyValue", "").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read back an export as text columns."""
    return (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))
