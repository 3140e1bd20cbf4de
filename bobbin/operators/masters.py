"""Master lists: styles (item, code, colour, fabrics), staff, suppliers and the pick lists
built from them.  Masters accept repeated inserts; lookups take the row with the lowest seq.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bobbin.functions.text import trim_ws
from bobbin.operators import stock


def style_listing(styles: DataFrame) -> DataFrame:
    return styles.select("seq", "item_name", "item_code", "color")


def style_fabric_rows(styles: DataFrame) -> DataFrame:
    """One row per fabric entry of each style, trimmed; empty entries kept."""
    x = styles.select("seq", F.posexplode("fabrics").alias("p", "f"))
    return x.select("seq", (F.col("p") + 1).cast("int").alias("pos"), trim_ws("f").alias("fabric"))


def children_sorted(styles: DataFrame, parent: str, child: str, out: str) -> DataFrame:
    """Per non-null parent value, the sorted distinct non-null child values."""
    return (styles.where(F.col(parent).isNotNull()).groupBy(parent)
            .agg(F.sort_array(F.collect_set(child)).alias(out)))


def item_fabric_options(styles: DataFrame, rolls: DataFrame) -> DataFrame:
    """For each style code (its lowest-seq row), each needed fabric with the colours in stock."""
    first = (styles.groupBy("item_code").agg(F.min_by("fabrics", F.col("seq")).alias("fabrics")))
    needs = first.select("item_code", F.explode(F.array_distinct("fabrics")).alias("fabric"))
    in_stock = (stock.fabric_stock_summary(rolls).groupBy("fabric_name")
                .agg(F.sort_array(F.collect_set("color")).alias("colors")))
    x = needs.join(in_stock, needs["fabric"] == in_stock["fabric_name"], "left")
    return x.select("item_code", "fabric",
                    F.coalesce(F.col("colors"), F.array().cast("array<string>")).alias("colors"))
