"""Fabric rolls and accessory stock.

Fabric is held as rolls, each ``Available`` until a lot consumes it.  Accessories are kept as a
balance per name: ``Inward`` moves add, every other move type subtracts, with no floor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


AVAILABLE = "Available"
CONSUMED = "Consumed"

ROLL_COLUMNS = ["roll_id", "fabric_name", "color", "batch_id", "roll_no", "quantity", "uom",
                "supplier", "bill_no", "status", "date_added"]



def available(rolls: DataFrame) -> DataFrame:
    return rolls.where(F.col("status") == AVAILABLE)


def available_rolls(rolls: DataFrame) -> DataFrame:
    return available(rolls).select("roll_id", "fabric_name", "color", "roll_no", "quantity")


def available_rolls_for(rolls: DataFrame, pairs: DataFrame) -> DataFrame:
    """Available rolls of the (fabric_name, color) pairs asked for, for many pairs at once."""
    return available(rolls).join(pairs.select("fabric_name", "color").distinct(),
                                 ["fabric_name", "color"], "left_semi")


def fabric_stock_summary(rolls: DataFrame) -> DataFrame:
    """Available weight and roll count per (fabric, colour) as stored; the unit is ignored."""
    return (available(rolls).groupBy("fabric_name", "color")
            .agg(F.sum("quantity").cast("decimal(24,3)").alias("total_qty"),
                 F.count(F.lit(1)).alias("roll_count")))


def consume_rolls(rolls: DataFrame, lots: DataFrame) -> DataFrame:
    """Mark every roll listed by any lot as Consumed, whatever its status was."""
    used = (lots.select(F.explode("consumed_rolls").alias("roll_id"))
            .where(F.col("roll_id").isNotNull()).distinct()
            .withColumn("_used", F.lit(True)))
    x = rolls.join(used, "roll_id", "left")
    return x.select(*[
        F.when(F.col("_used"), F.lit(CONSUMED)).otherwise(F.col("status")).alias("status")
        if c == "status" else F.col(c) for c in ROLL_COLUMNS
    ])


def roll_label() -> Column:
    """'<roll_no> (<weight>kg)' as picked on forms: no trailing zeros, but one decimal at least."""
    weight = F.regexp_replace(F.col("quantity").cast("decimal(14,3)").cast("string"), "(\\.\\d+?)0+$", "$1")
    return F.concat("roll_no", F.lit(" ("), weight, F.lit("kg)"))


def resolve_roll_picks(rolls: DataFrame, picks: DataFrame) -> DataFrame:
    """Match picked labels to available rolls and gather the roll ids per form.

    ``picks`` holds (form_id, fabric_name, color, labels).  A label matches every available roll of that fabric and
    colour with the same label text; two receipts in one minute share roll numbers, so that can be several.  Forms
    whose labels match nothing keep an empty list.
    """
    picked = picks.select("form_id", "fabric_name", "color", F.explode_outer("labels").alias("label")).distinct()
    offered = available(rolls).select("roll_id", "fabric_name", "color", roll_label().alias("label"))
    return picked.join(offered, ["fabric_name", "color", "label"], "left").groupBy("form_id").agg(
        F.sort_array(F.collect_set("roll_id")).alias("roll_ids"))


def signed_quantity() -> Column:
    """What an accessory move adds to the balance: Inward adds, anything else subtracts; null counts 0."""
    qty = F.coalesce(F.col("qty"), F.lit(0).cast("decimal(14,3)"))
    return F.when(F.col("type") == "Inward", qty).otherwise(-qty)


def accessory_balances(moves: DataFrame) -> DataFrame:
    """Balance per accessory name, with the unit of the latest move (by seq) that names one."""
    return moves.groupBy("name").agg(
        F.sum(signed_quantity()).cast("decimal(28,3)").alias("quantity"),
        F.max_by("uom", F.when(F.col("uom").isNotNull(), F.col("seq"))).alias("uom"),
    )


def accessory_log_rows(moves: DataFrame, inward: DataFrame) -> DataFrame:
    """The purchase inward rows as they are appended to the accessory move log.

    Rows get seq = (the log's highest seq) + (purchase seq): unique, after every existing
    row and in purchase order, without a numbering pass.
    """
    top = moves.agg(F.max("seq")).first()[0] or 0
    return inward.select((F.lit(top) + F.col("purchase_seq")).cast("bigint").alias("seq"),
                         "name", "type", "qty", "uom", "remarks", "date")


def fabric_use_by_style(lots: DataFrame, rolls: DataFrame) -> DataFrame:
    """Fabric used per style code and fabric: rolls, weight, pieces cut, and weight per piece.

    A roll is used whole, once, by the earliest lot that lists it.  ``pieces`` counts each lot that used the
    fabric once; ``per_piece`` is null where no piece was cut.
    """
    lot = F.struct("date_created", "seq", "item_code", "total_qty")
    owners = (lots.select(F.explode("consumed_rolls").alias("roll_id"), lot.alias("lot"))
              .where("roll_id IS NOT NULL").groupBy("roll_id").agg(F.min("lot").alias("lot")))
    by_lot = (owners.join(rolls.select("roll_id", "fabric_name", "quantity"), "roll_id")
              .groupBy("lot.item_code", "fabric_name", "lot.seq")
              .agg(F.count(F.lit(1)).alias("rolls"), F.sum("quantity").alias("quantity"),
                   F.max("lot.total_qty").alias("pieces")))
    used = by_lot.groupBy("item_code", "fabric_name").agg(
        F.sum("rolls").alias("rolls"), F.sum("quantity").cast("decimal(28,3)").alias("quantity"),
        F.coalesce(F.sum("pieces"), F.lit(0)).alias("pieces"))
    return used.withColumn("per_piece", F.col("quantity").cast("double") / F.nullif("pieces", F.lit(0)))


def fabric_to_buy(requested: DataFrame, use_by_style: DataFrame, rolls: DataFrame) -> DataFrame:
    """Fabric that requested lots (item_code, total_qty) will need, by the use per piece so far, and what stock lacks.

    Requested item codes without a known use per piece add nothing.
    """
    pieces = requested.groupBy("item_code").agg(F.coalesce(F.sum("total_qty"), F.lit(0)).alias("pieces"))
    needs = use_by_style.where("per_piece IS NOT NULL").select("item_code", "fabric_name", "per_piece").join(pieces, "item_code")
    needed = needs.groupBy("fabric_name").agg(
        F.sum("pieces").cast("bigint").alias("pieces"), F.sum(F.col("pieces") * F.col("per_piece")).alias("needed"))
    in_stock = available(rolls).groupBy("fabric_name").agg(F.sum("quantity").alias("available"))
    lacking = F.greatest(F.col("needed") - F.col("available").cast("double"), F.lit(0.0))
    return needed.join(in_stock, "fabric_name", "left").withColumn(
        "available", F.coalesce("available", F.lit(0)).cast("decimal(28,3)")).withColumn("to_buy", lacking)
