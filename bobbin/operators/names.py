"""One spelling for names that differ only in case or spacing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bobbin.functions.text import WHITE_SPACE_CLASS, col_of, trim_ws

# The columns that hold each kind of name, as table and column.
NAME_COLUMNS = {
    "supplier": [("supplier_ledger", "supplier"), ("purchases", "supplier"), ("payments", "supplier"), ("fabric_rolls", "supplier")],
    "fabric": [("fabric_rolls", "fabric_name"), ("roll_picks", "fabric_name")],
    "color": [("fabric_rolls", "color"), ("roll_picks", "color")],
    "accessory": [("accessory_moves", "name")],
    "staff": [("staff", "name"), ("punches", "staff")],
}


def tidy(name: Column | str) -> Column:
    """A name without white space at its ends and with single spaces inside."""
    return F.regexp_replace(trim_ws(col_of(name)), WHITE_SPACE_CLASS + "+", " ")


def unify_names(tables: dict[str, DataFrame]) -> DataFrame:
    """kind, spelling, uses and unified for every spelling in ``NAME_COLUMNS``; null and blank names are left out.

    Names that are equal once tidied and lower-cased get the tidied spelling that most rows have, the first in binary
    order in a tie.  Rows are counted per spelling before anything else, so a frequent name costs no more than others.
    """
    counts = None
    for kind, columns in NAME_COLUMNS.items():
        for table, column in columns:
            found = tables[table].groupBy(F.col(column).alias("spelling")).agg(F.count(F.lit(1)).alias("uses")).select(
                F.lit(kind).alias("kind"), "spelling", "uses")
            counts = found if counts is None else counts.unionByName(found)
    counts = counts.groupBy("kind", "spelling").agg(F.sum("uses").alias("uses")).withColumn("tidied", tidy("spelling")).where("tidied <> ''")
    counts = counts.withColumn("same", F.lower("tidied"))
    best = counts.groupBy("kind", "same", "tidied").agg(F.sum("uses").alias("uses")).groupBy("kind", "same").agg(
        F.min(F.struct(-F.col("uses"), "tidied")).alias("best"))
    return counts.join(best, ["kind", "same"]).select("kind", "spelling", "uses", F.col("best.tidied").alias("unified"))


def with_unified_names(table: DataFrame, name: str, names: DataFrame) -> DataFrame:
    """``table`` (stored as ``name``) with the unified spelling in each of its name columns."""
    for kind, columns in NAME_COLUMNS.items():
        for column in (c for t, c in columns if t == name):
            found = names.where(F.col("kind") == kind).select(F.col("spelling").alias(column), F.col("unified").alias("_unified"))
            table = table.join(found, column, "left").withColumn(column, F.coalesce("_unified", column)).select(table.columns)
    return table
