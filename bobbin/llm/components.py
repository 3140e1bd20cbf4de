"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bobbin.session import run_folder
from bobbin.sources.tables import write_and_reload


def _stars(links: DataFrame) -> DataFrame:
    """Hang the larger neighbours of every node on the smallest node around it."""
    both = links.union(links.select(F.col("low"), F.col("high"))).toDF("node", "other")
    lowest = both.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("node", "least").alias("least"))
    return both.join(lowest, "node").where(F.col("other") > F.col("node")).select(
        F.col("other").alias("high"), F.col("least").alias("low"))


def _small_stars(links: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours on the smallest of them."""
    lowest = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(lowest, "high").where(F.col("low") > F.col("least")).select(
        F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(lowest.select("high", F.col("least").alias("low")))


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of ``links`` but the smallest ones.

    ``links`` has two id columns.  Each round writes the contracted links to the shared folder; the number of
    rounds grows with the logarithm of the longest chain.
    """
    spark = links.sparkSession
    a, b = (F.col(c).cast("long") for c in links.columns)
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct()
    folder, state, number = run_folder(spark, "components"), None, 0
    while True:
        links = write_and_reload(links, f"{folder}/{number}")
        new = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if new == state or not new[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state, number = new, number + 1
        links = _small_stars(_stars(links).distinct()).distinct()
