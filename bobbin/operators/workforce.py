"""Attendance from punches, and piece-rate pay from lot moves.

A worker is paid for the pieces moved *to* their stage in a month, at the current rate for the
lot's item and the stage's process.  Attendance keeps, per staff and day, the last ``In`` and
the last ``Out`` that follows the first ``In``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bobbin.functions import dates
from bobbin.operators.production import resolved_lots, unique_moves

UNKNOWN_ITEM = "Unknown"
PRESENT = "Present"


def monthly_output(moves: DataFrame, year: int, month: int) -> DataFrame:
    """Pieces received per (worker, lot, destination stage) within one calendar month."""
    start, end = dates.month_window(year, month)
    m = unique_moves(moves.where(dates.in_window("timestamp", start, end)),
                     ["seq", "karigar", "lot_no", "to_stage", "qty"])
    return m.groupBy("karigar", "lot_no", "to_stage").agg(F.sum("qty").cast("bigint").alias("qty"))


def current_piece_rates(rate_updates: DataFrame) -> DataFrame:
    """Last non-null rate per (item, process) by seq, with the time it was set."""
    key = F.when(F.col("rate").isNotNull(), F.col("seq"))
    return (rate_updates.groupBy("item", "process")
            .agg(F.max_by(F.struct("rate", "updated_at"), key).alias("_r"), F.max(key).alias("_k"))
            .where(F.col("_k").isNotNull())
            .select("item", "process", "_r.rate", "_r.updated_at"))


def process_of(stage_col: str = "to_stage"):
    """The process of a stage: the text before the first ' - ', or the whole text."""
    return F.split(F.col(stage_col), " - ", 2).getItem(0)


def piece_rate_payout(moves: DataFrame, lots: DataFrame, rate_updates: DataFrame,
                      year: int, month: int) -> DataFrame:
    """Monthly pay per (worker, lot, destination stage): pieces x current rate.

    Aggregates the month's moves first, then looks up item and rate, so the joins see one row
    per group rather than one per move.
    """
    out = monthly_output(moves, year, month)
    items = resolved_lots(lots, ["item_name"]).select("lot_no", F.col("item_name").alias("_item"))
    rates = current_piece_rates(rate_updates).select(
        F.col("item").alias("_ri"), F.col("process").alias("_rp"), F.col("rate").alias("_rate"))
    x = (out.join(items, "lot_no", "left")
         .withColumn("item", F.coalesce("_item", F.lit(UNKNOWN_ITEM)))
         .withColumn("process", process_of("to_stage")))
    x = x.join(rates, (x["item"] == rates["_ri"]) & (x["process"] == rates["_rp"]), "left")
    rate = F.coalesce(F.col("_rate"), F.lit(0).cast("decimal(14,2)"))
    return x.select(
        F.col("karigar").alias("staff"), "lot_no", "to_stage", "item", "process", "qty",
        rate.alias("rate"),
        (F.col("qty") * rate).cast("decimal(24,2)").alias("total_pay"))


def payout_total(payout: DataFrame) -> DataFrame:
    return payout.agg(F.coalesce(F.sum("total_pay"), F.lit(0)).cast("decimal(28,2)").alias("total_pay"))


def fold_attendance(punches: DataFrame) -> DataFrame:
    """One row per (staff, day) with an In: last In time, last Out after the first In.

    Only min/max per group are needed, and they ignore repeated copies of a punch, so no
    de-duplication shuffle is required and late punches fold in like any other.
    """
    p = punches.where(F.col("action").isin("In", "Out"))
    at = F.struct("ts", "seq")
    is_in = F.col("action") == "In"
    is_out = F.col("action") == "Out"
    g = p.groupBy("staff", dates.day_of("ts").alias("day")).agg(
        F.min(F.when(is_in, at)).alias("first_in"),
        F.max(F.when(is_in, at)).alias("last_in"),
        F.max(F.when(is_out, at)).alias("last_out"),
    )
    return attendance_rows(g)


def attendance_rows(g: DataFrame) -> DataFrame:
    """From per-(staff, day) first In, last In and last Out, the attendance table rows."""
    return g.where(F.col("first_in").isNotNull()).select(
        "staff", "day",
        F.date_format("last_in.ts", dates.CLOCK_TIME).alias("in_time"),
        F.when(F.col("last_out") > F.col("first_in"),
               F.date_format("last_out.ts", dates.CLOCK_TIME)).alias("out_time"),
        F.lit(PRESENT).alias("status"))


def attendance_on_day(punches: DataFrame, day: dt.date) -> DataFrame:
    nxt = day + dt.timedelta(days=1)
    start, end = dt.datetime(day.year, day.month, day.day), dt.datetime(nxt.year, nxt.month, nxt.day)
    rows = fold_attendance(punches.where(dates.in_window("ts", start, end)))
    return rows.select("staff", "in_time", "out_time")


def staff_by_role(staff: DataFrame, role: str) -> DataFrame:
    """Names holding ``role``, unsorted, duplicates kept."""
    return staff.where(F.col("role") == role).select("name")
